WITH x AS (
  SELECT cliente_id, ingreso_estimado,
         CASE WHEN regexp_full_match(ingreso_estimado, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(ingreso_estimado AS DOUBLE) END AS v
  FROM clientes
),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM x)
SELECT cliente_id, ingreso_estimado,
       coalesce(v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1), false) AS is_outlier
FROM x, q
