WITH c AS ({{clean_customers}})
SELECT variable, value, count(*) AS n FROM (
SELECT 'region' AS variable, region AS value FROM c
UNION ALL SELECT 'tipo_zona' AS variable, tipo_zona AS value FROM c
UNION ALL SELECT 'estado_civil' AS variable, estado_civil AS value FROM c
UNION ALL SELECT 'tipo_plan' AS variable, tipo_plan AS value FROM c
UNION ALL SELECT 'tipo_dispositivo' AS variable, tipo_dispositivo AS value FROM c
) s WHERE value IS NOT NULL GROUP BY variable, value ORDER BY variable, n DESC, value
