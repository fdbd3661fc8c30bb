WITH a AS ({{churn_analytic_table}}),
long AS (
  SELECT 'region' AS variable, region AS level, ever_churn FROM a
  UNION ALL SELECT 'tipo_zona', tipo_zona, ever_churn FROM a
  UNION ALL SELECT 'sexo', sexo, ever_churn FROM a
  UNION ALL SELECT 'estado_civil', estado_civil, ever_churn FROM a
  UNION ALL SELECT 'tipo_plan', tipo_plan, ever_churn FROM a
  UNION ALL SELECT 'tipo_dispositivo', tipo_dispositivo, ever_churn FROM a
  UNION ALL SELECT 'descuento_activo', CAST(descuento_activo AS VARCHAR), ever_churn FROM a
)
SELECT variable, level, count(*) AS n_customers, sum(ever_churn) AS n_churn, sum(ever_churn) * 100.0 / count(*) AS churn_rate
FROM long
WHERE level IS NOT NULL AND ever_churn IS NOT NULL
GROUP BY variable, level
