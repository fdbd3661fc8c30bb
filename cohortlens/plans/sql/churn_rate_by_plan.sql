SELECT tipo_plan, count(*) AS n_customers, sum(ever_churn) AS n_churn, sum(ever_churn) * 100.0 / count(*) AS churn_rate
FROM ({{churn_analytic_table}}) a
WHERE tipo_plan IS NOT NULL AND ever_churn IS NOT NULL
GROUP BY tipo_plan
ORDER BY churn_rate DESC, tipo_plan
