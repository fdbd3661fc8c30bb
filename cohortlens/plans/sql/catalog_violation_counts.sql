SELECT 'sexo' AS variable, count(*) AS n_rows, CAST(count(*) FILTER (WHERE sexo IS NULL OR sexo NOT IN ('M', 'F')) AS BIGINT) AS n_violations FROM clientes
UNION ALL
SELECT 'estado_civil', count(*), CAST(count(*) FILTER (WHERE estado_civil IS NULL OR estado_civil NOT IN ('Soltero/a', 'Casado/a', 'Divorciado/a')) AS BIGINT) FROM clientes
UNION ALL
SELECT 'tipo_plan', count(*), CAST(count(*) FILTER (WHERE tipo_plan IS NULL OR tipo_plan NOT IN ('Prepago', 'Contrato', 'Premium')) AS BIGINT) FROM clientes
UNION ALL
SELECT 'churn', count(*), CAST(count(*) FILTER (WHERE label IS NULL OR label NOT IN (0, 1)) AS BIGINT)
FROM (SELECT CASE WHEN regexp_full_match(churn, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(churn AS DOUBLE) END AS label FROM churn_target) p
