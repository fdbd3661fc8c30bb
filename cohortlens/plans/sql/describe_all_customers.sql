WITH c AS ({{clean_customers}})
SELECT variable, count, "unique", top, freq, mean, std, min, q25, q50, q75, max FROM (
SELECT 5 AS pos, 'edad' AS variable, count(edad) AS count, CAST(NULL AS BIGINT) AS "unique", CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq, avg(edad) AS mean, stddev_samp(edad) AS std, min(edad) AS min, quantile_cont(edad, 0.25) AS q25, quantile_cont(edad, 0.5) AS q50, quantile_cont(edad, 0.75) AS q75, max(edad) AS max FROM c
UNION ALL SELECT 4 AS pos, 'poblacion_zona' AS variable, count(poblacion_zona) AS count, CAST(NULL AS BIGINT) AS "unique", CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq, avg(poblacion_zona) AS mean, stddev_samp(poblacion_zona) AS std, min(poblacion_zona) AS min, quantile_cont(poblacion_zona, 0.25) AS q25, quantile_cont(poblacion_zona, 0.5) AS q50, quantile_cont(poblacion_zona, 0.75) AS q75, max(poblacion_zona) AS max FROM c
UNION ALL SELECT 8 AS pos, 'num_lineas' AS variable, count(num_lineas) AS count, CAST(NULL AS BIGINT) AS "unique", CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq, avg(num_lineas) AS mean, stddev_samp(num_lineas) AS std, min(num_lineas) AS min, quantile_cont(num_lineas, 0.25) AS q25, quantile_cont(num_lineas, 0.5) AS q50, quantile_cont(num_lineas, 0.75) AS q75, max(num_lineas) AS max FROM c
UNION ALL SELECT 11 AS pos, 'ingreso_estimado' AS variable, count(ingreso_estimado) AS count, CAST(NULL AS BIGINT) AS "unique", CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq, avg(ingreso_estimado) AS mean, stddev_samp(ingreso_estimado) AS std, min(ingreso_estimado) AS min, quantile_cont(ingreso_estimado, 0.25) AS q25, quantile_cont(ingreso_estimado, 0.5) AS q50, quantile_cont(ingreso_estimado, 0.75) AS q75, max(ingreso_estimado) AS max FROM c
UNION ALL SELECT 12 AS pos, 'antiguedad_meses' AS variable, count(antiguedad_meses) AS count, CAST(NULL AS BIGINT) AS "unique", CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq, avg(antiguedad_meses) AS mean, stddev_samp(antiguedad_meses) AS std, min(antiguedad_meses) AS min, quantile_cont(antiguedad_meses, 0.25) AS q25, quantile_cont(antiguedad_meses, 0.5) AS q50, quantile_cont(antiguedad_meses, 0.75) AS q75, max(antiguedad_meses) AS max FROM c
UNION ALL SELECT 13 AS pos, 'descuento_activo' AS variable, count(descuento_activo) AS count, CAST(NULL AS BIGINT) AS "unique", CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq, avg(descuento_activo) AS mean, stddev_samp(descuento_activo) AS std, min(descuento_activo) AS min, quantile_cont(descuento_activo, 0.25) AS q25, quantile_cont(descuento_activo, 0.5) AS q50, quantile_cont(descuento_activo, 0.75) AS q75, max(descuento_activo) AS max FROM c
UNION ALL SELECT 0, 'cliente_id', (SELECT count(cliente_id) FROM c), (SELECT count(DISTINCT cliente_id) FROM c), (SELECT cliente_id FROM c WHERE cliente_id IS NOT NULL GROUP BY cliente_id ORDER BY count(*) DESC, cliente_id LIMIT 1), (SELECT count(*) FROM c WHERE cliente_id IS NOT NULL GROUP BY cliente_id ORDER BY count(*) DESC, cliente_id LIMIT 1), NULL, NULL, NULL, NULL, NULL, NULL, NULL
UNION ALL SELECT 1, 'zona_id', (SELECT count(zona_id) FROM c), (SELECT count(DISTINCT zona_id) FROM c), (SELECT zona_id FROM c WHERE zona_id IS NOT NULL GROUP BY zona_id ORDER BY count(*) DESC, zona_id LIMIT 1), (SELECT count(*) FROM c WHERE zona_id IS NOT NULL GROUP BY zona_id ORDER BY count(*) DESC, zona_id LIMIT 1), NULL, NULL, NULL, NULL, NULL, NULL, NULL
UNION ALL SELECT 2, 'region', (SELECT count(region) FROM c), (SELECT count(DISTINCT region) FROM c), (SELECT region FROM c WHERE region IS NOT NULL GROUP BY region ORDER BY count(*) DESC, region LIMIT 1), (SELECT count(*) FROM c WHERE region IS NOT NULL GROUP BY region ORDER BY count(*) DESC, region LIMIT 1), NULL, NULL, NULL, NULL, NULL, NULL, NULL
UNION ALL SELECT 3, 'tipo_zona', (SELECT count(tipo_zona) FROM c), (SELECT count(DISTINCT tipo_zona) FROM c), (SELECT tipo_zona FROM c WHERE tipo_zona IS NOT NULL GROUP BY tipo_zona ORDER BY count(*) DESC, tipo_zona LIMIT 1), (SELECT count(*) FROM c WHERE tipo_zona IS NOT NULL GROUP BY tipo_zona ORDER BY count(*) DESC, tipo_zona LIMIT 1), NULL, NULL, NULL, NULL, NULL, NULL, NULL
UNION ALL SELECT 6, 'sexo', (SELECT count(sexo) FROM c), (SELECT count(DISTINCT sexo) FROM c), (SELECT sexo FROM c WHERE sexo IS NOT NULL GROUP BY sexo ORDER BY count(*) DESC, sexo LIMIT 1), (SELECT count(*) FROM c WHERE sexo IS NOT NULL GROUP BY sexo ORDER BY count(*) DESC, sexo LIMIT 1), NULL, NULL, NULL, NULL, NULL, NULL, NULL
UNION ALL SELECT 7, 'estado_civil', (SELECT count(estado_civil) FROM c), (SELECT count(DISTINCT estado_civil) FROM c), (SELECT estado_civil FROM c WHERE estado_civil IS NOT NULL GROUP BY estado_civil ORDER BY count(*) DESC, estado_civil LIMIT 1), (SELECT count(*) FROM c WHERE estado_civil IS NOT NULL GROUP BY estado_civil ORDER BY count(*) DESC, estado_civil LIMIT 1), NULL, NULL, NULL, NULL, NULL, NULL, NULL
UNION ALL SELECT 9, 'tipo_plan', (SELECT count(tipo_plan) FROM c), (SELECT count(DISTINCT tipo_plan) FROM c), (SELECT tipo_plan FROM c WHERE tipo_plan IS NOT NULL GROUP BY tipo_plan ORDER BY count(*) DESC, tipo_plan LIMIT 1), (SELECT count(*) FROM c WHERE tipo_plan IS NOT NULL GROUP BY tipo_plan ORDER BY count(*) DESC, tipo_plan LIMIT 1), NULL, NULL, NULL, NULL, NULL, NULL, NULL
UNION ALL SELECT 10, 'tipo_dispositivo', (SELECT count(tipo_dispositivo) FROM c), (SELECT count(DISTINCT tipo_dispositivo) FROM c), (SELECT tipo_dispositivo FROM c WHERE tipo_dispositivo IS NOT NULL GROUP BY tipo_dispositivo ORDER BY count(*) DESC, tipo_dispositivo LIMIT 1), (SELECT count(*) FROM c WHERE tipo_dispositivo IS NOT NULL GROUP BY tipo_dispositivo ORDER BY count(*) DESC, tipo_dispositivo LIMIT 1), NULL, NULL, NULL, NULL, NULL, NULL, NULL
) s ORDER BY pos
