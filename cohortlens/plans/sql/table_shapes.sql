SELECT 'clientes' AS "table", count(*) AS n_rows, CAST(14 AS BIGINT) AS n_columns FROM clientes
UNION ALL
SELECT 'churn_target', count(*), CAST(4 AS BIGINT) FROM churn_target
