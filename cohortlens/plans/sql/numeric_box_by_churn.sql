WITH a AS ({{churn_analytic_table}})
SELECT * FROM (
WITH v AS (SELECT 'edad' AS variable, ever_churn, edad AS x FROM a WHERE edad IS NOT NULL AND ever_churn IS NOT NULL
UNION ALL SELECT 'ingreso_estimado' AS variable, ever_churn, ingreso_estimado AS x FROM a WHERE ingreso_estimado IS NOT NULL AND ever_churn IS NOT NULL
UNION ALL SELECT 'antiguedad_meses' AS variable, ever_churn, antiguedad_meses AS x FROM a WHERE antiguedad_meses IS NOT NULL AND ever_churn IS NOT NULL
UNION ALL SELECT 'num_lineas' AS variable, ever_churn, num_lineas AS x FROM a WHERE num_lineas IS NOT NULL AND ever_churn IS NOT NULL),
q AS (
  SELECT variable, ever_churn, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY variable, ever_churn
)
SELECT q.variable, q.ever_churn, q.n, q.q1, q.median, q.q3,
       least(q.q1, min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1))) AS whisker_low,
       greatest(q.q3, max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1))) AS whisker_high,
       CAST(count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS n_outliers
FROM v JOIN q ON v.variable = q.variable AND v.ever_churn = q.ever_churn
GROUP BY q.variable, q.ever_churn, q.n, q.q1, q.median, q.q3
) s ORDER BY variable, ever_churn
