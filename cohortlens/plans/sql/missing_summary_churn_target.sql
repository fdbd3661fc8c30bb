WITH counts AS (
  SELECT 'cliente_id' AS "column", count(*) - count(cliente_id) AS n_missing, count(*) AS n, 'string' AS dtype FROM churn_target
  UNION ALL SELECT 'fecha', count(*) - count(fecha), count(*), 'string' FROM churn_target
  UNION ALL SELECT 'churn', count(*) - count(churn), count(*), 'string' FROM churn_target
  UNION ALL SELECT 'fecha_carga', count(*) - count(fecha_carga), count(*), 'timestamp' FROM churn_target
)
SELECT "column", CAST(n_missing AS BIGINT) AS n_missing, n_missing * 100.0 / n AS pct_missing, dtype
FROM counts ORDER BY n_missing DESC, "column"
