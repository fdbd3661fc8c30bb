SELECT count(DISTINCT CAST(fecha AS DATE)) AS n_months, min(CAST(fecha AS DATE)) AS first_month, max(CAST(fecha AS DATE)) AS last_month
FROM churn_target
