SELECT tenure_band, count(*) AS n_customers, sum(ever_churn) AS n_churn, sum(ever_churn) * 100.0 / count(*) AS churn_rate
FROM (
  SELECT ever_churn,
         CASE WHEN antiguedad_meses >= 49 THEN '49+' WHEN antiguedad_meses >= 25 THEN '25-48'
              WHEN antiguedad_meses >= 13 THEN '13-24' WHEN antiguedad_meses >= 7 THEN '07-12'
              WHEN antiguedad_meses >= 0 THEN '00-06' END AS tenure_band
  FROM ({{churn_analytic_table}}) a
) t
WHERE tenure_band IS NOT NULL AND ever_churn IS NOT NULL
GROUP BY tenure_band
ORDER BY tenure_band
