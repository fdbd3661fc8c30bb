WITH c AS ({{clean_customers}})
SELECT variable, count, mean, std, min, q25, q50, q75, max FROM (
SELECT 0 AS pos, 'edad' AS variable, count(edad) AS count, avg(edad) AS mean, stddev_samp(edad) AS std, min(edad) AS min, quantile_cont(edad, 0.25) AS q25, quantile_cont(edad, 0.5) AS q50, quantile_cont(edad, 0.75) AS q75, max(edad) AS max FROM c
UNION ALL SELECT 1 AS pos, 'poblacion_zona' AS variable, count(poblacion_zona) AS count, avg(poblacion_zona) AS mean, stddev_samp(poblacion_zona) AS std, min(poblacion_zona) AS min, quantile_cont(poblacion_zona, 0.25) AS q25, quantile_cont(poblacion_zona, 0.5) AS q50, quantile_cont(poblacion_zona, 0.75) AS q75, max(poblacion_zona) AS max FROM c
UNION ALL SELECT 2 AS pos, 'num_lineas' AS variable, count(num_lineas) AS count, avg(num_lineas) AS mean, stddev_samp(num_lineas) AS std, min(num_lineas) AS min, quantile_cont(num_lineas, 0.25) AS q25, quantile_cont(num_lineas, 0.5) AS q50, quantile_cont(num_lineas, 0.75) AS q75, max(num_lineas) AS max FROM c
UNION ALL SELECT 3 AS pos, 'ingreso_estimado' AS variable, count(ingreso_estimado) AS count, avg(ingreso_estimado) AS mean, stddev_samp(ingreso_estimado) AS std, min(ingreso_estimado) AS min, quantile_cont(ingreso_estimado, 0.25) AS q25, quantile_cont(ingreso_estimado, 0.5) AS q50, quantile_cont(ingreso_estimado, 0.75) AS q75, max(ingreso_estimado) AS max FROM c
UNION ALL SELECT 4 AS pos, 'antiguedad_meses' AS variable, count(antiguedad_meses) AS count, avg(antiguedad_meses) AS mean, stddev_samp(antiguedad_meses) AS std, min(antiguedad_meses) AS min, quantile_cont(antiguedad_meses, 0.25) AS q25, quantile_cont(antiguedad_meses, 0.5) AS q50, quantile_cont(antiguedad_meses, 0.75) AS q75, max(antiguedad_meses) AS max FROM c
UNION ALL SELECT 5 AS pos, 'descuento_activo' AS variable, count(descuento_activo) AS count, avg(descuento_activo) AS mean, stddev_samp(descuento_activo) AS std, min(descuento_activo) AS min, quantile_cont(descuento_activo, 0.25) AS q25, quantile_cont(descuento_activo, 0.5) AS q50, quantile_cont(descuento_activo, 0.75) AS q75, max(descuento_activo) AS max FROM c
) s ORDER BY pos
