SELECT 'clientes' AS tabla, count(*) AS filas, count(DISTINCT cliente_id) AS clientes_unicos FROM clientes
UNION ALL
SELECT 'churn_target', count(*), count(DISTINCT cliente_id) FROM churn_target
