SELECT ever_churn, count(*) AS n_customers, count(*) * 100.0 / sum(count(*)) OVER () AS pct_customers
FROM ({{churn_analytic_table}}) a
GROUP BY ever_churn
