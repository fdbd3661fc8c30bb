SELECT tipo_plan, CAST(CASE tipo_plan WHEN 'Prepago' THEN 1 WHEN 'Contrato' THEN 2 ELSE 3 END AS BIGINT) AS "order", n, q1, median, q3, whisker_low, whisker_high, n_outliers FROM (
WITH v AS (SELECT tipo_plan, ingreso_estimado AS x FROM ({{clean_customers}}) c WHERE tipo_plan IN ('Prepago', 'Contrato', 'Premium') AND ingreso_estimado IS NOT NULL),
q AS (
  SELECT tipo_plan, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY tipo_plan
)
SELECT q.tipo_plan, q.n, q.q1, q.median, q.q3,
       least(q.q1, min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1))) AS whisker_low,
       greatest(q.q3, max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1))) AS whisker_high,
       CAST(count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS n_outliers
FROM v JOIN q ON v.tipo_plan = q.tipo_plan
GROUP BY q.tipo_plan, q.n, q.q1, q.median, q.q3
) s ORDER BY 2
