WITH c AS ({{clean_customers}}),
long AS (
SELECT 'region' AS variable, region AS value FROM c
UNION ALL SELECT 'tipo_zona' AS variable, tipo_zona AS value FROM c
UNION ALL SELECT 'sexo' AS variable, sexo AS value FROM c
UNION ALL SELECT 'estado_civil' AS variable, estado_civil AS value FROM c
UNION ALL SELECT 'tipo_plan' AS variable, tipo_plan AS value FROM c
UNION ALL SELECT 'tipo_dispositivo' AS variable, tipo_dispositivo AS value FROM c
UNION ALL SELECT 'descuento_activo', CAST(descuento_activo AS VARCHAR) FROM c
)
SELECT variable, value, count(*) AS n, round_even(count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY variable), 2) AS pct
FROM long GROUP BY variable, value
