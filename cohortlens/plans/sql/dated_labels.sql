-- Panel rows with a key and a date, labels read as numbers.
SELECT cliente_id, CAST(date_trunc('month', CAST(fecha AS DATE)) AS DATE) AS month, fecha_carga,
       CASE WHEN regexp_full_match(churn, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(churn AS DOUBLE) END AS label
FROM churn_target WHERE cliente_id IS NOT NULL AND fecha IS NOT NULL
