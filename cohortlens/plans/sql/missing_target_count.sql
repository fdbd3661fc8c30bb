SELECT count(*) AS n_rows, CAST(count(*) - count(ever_churn) AS BIGINT) AS n_missing_target
FROM ({{churn_analytic_table}}) a
