WITH c AS ({{clean_customers}})
SELECT 'edad' AS var_x, 'edad' AS var_y, CASE WHEN regr_count(edad, edad) >= 2 AND var_samp(edad) FILTER (WHERE edad IS NOT NULL) > 0 THEN 1.0 END AS r FROM c
UNION ALL SELECT 'edad' AS var_x, 'num_lineas' AS var_y, CASE WHEN regr_count(num_lineas, edad) >= 2 AND regr_sxx(num_lineas, edad) > 0 AND regr_syy(num_lineas, edad) > 0 THEN regr_sxy(num_lineas, edad) / sqrt(regr_sxx(num_lineas, edad) * regr_syy(num_lineas, edad)) END AS r FROM c
UNION ALL SELECT 'edad' AS var_x, 'ingreso_estimado' AS var_y, CASE WHEN regr_count(ingreso_estimado, edad) >= 2 AND regr_sxx(ingreso_estimado, edad) > 0 AND regr_syy(ingreso_estimado, edad) > 0 THEN regr_sxy(ingreso_estimado, edad) / sqrt(regr_sxx(ingreso_estimado, edad) * regr_syy(ingreso_estimado, edad)) END AS r FROM c
UNION ALL SELECT 'edad' AS var_x, 'antiguedad_meses' AS var_y, CASE WHEN regr_count(antiguedad_meses, edad) >= 2 AND regr_sxx(antiguedad_meses, edad) > 0 AND regr_syy(antiguedad_meses, edad) > 0 THEN regr_sxy(antiguedad_meses, edad) / sqrt(regr_sxx(antiguedad_meses, edad) * regr_syy(antiguedad_meses, edad)) END AS r FROM c
UNION ALL SELECT 'edad' AS var_x, 'poblacion_zona' AS var_y, CASE WHEN regr_count(poblacion_zona, edad) >= 2 AND regr_sxx(poblacion_zona, edad) > 0 AND regr_syy(poblacion_zona, edad) > 0 THEN regr_sxy(poblacion_zona, edad) / sqrt(regr_sxx(poblacion_zona, edad) * regr_syy(poblacion_zona, edad)) END AS r FROM c
UNION ALL SELECT 'num_lineas' AS var_x, 'edad' AS var_y, CASE WHEN regr_count(edad, num_lineas) >= 2 AND regr_sxx(edad, num_lineas) > 0 AND regr_syy(edad, num_lineas) > 0 THEN regr_sxy(edad, num_lineas) / sqrt(regr_sxx(edad, num_lineas) * regr_syy(edad, num_lineas)) END AS r FROM c
UNION ALL SELECT 'num_lineas' AS var_x, 'num_lineas' AS var_y, CASE WHEN regr_count(num_lineas, num_lineas) >= 2 AND var_samp(num_lineas) FILTER (WHERE num_lineas IS NOT NULL) > 0 THEN 1.0 END AS r FROM c
UNION ALL SELECT 'num_lineas' AS var_x, 'ingreso_estimado' AS var_y, CASE WHEN regr_count(ingreso_estimado, num_lineas) >= 2 AND regr_sxx(ingreso_estimado, num_lineas) > 0 AND regr_syy(ingreso_estimado, num_lineas) > 0 THEN regr_sxy(ingreso_estimado, num_lineas) / sqrt(regr_sxx(ingreso_estimado, num_lineas) * regr_syy(ingreso_estimado, num_lineas)) END AS r FROM c
UNION ALL SELECT 'num_lineas' AS var_x, 'antiguedad_meses' AS var_y, CASE WHEN regr_count(antiguedad_meses, num_lineas) >= 2 AND regr_sxx(antiguedad_meses, num_lineas) > 0 AND regr_syy(antiguedad_meses, num_lineas) > 0 THEN regr_sxy(antiguedad_meses, num_lineas) / sqrt(regr_sxx(antiguedad_meses, num_lineas) * regr_syy(antiguedad_meses, num_lineas)) END AS r FROM c
UNION ALL SELECT 'num_lineas' AS var_x, 'poblacion_zona' AS var_y, CASE WHEN regr_count(poblacion_zona, num_lineas) >= 2 AND regr_sxx(poblacion_zona, num_lineas) > 0 AND regr_syy(poblacion_zona, num_lineas) > 0 THEN regr_sxy(poblacion_zona, num_lineas) / sqrt(regr_sxx(poblacion_zona, num_lineas) * regr_syy(poblacion_zona, num_lineas)) END AS r FROM c
UNION ALL SELECT 'ingreso_estimado' AS var_x, 'edad' AS var_y, CASE WHEN regr_count(edad, ingreso_estimado) >= 2 AND regr_sxx(edad, ingreso_estimado) > 0 AND regr_syy(edad, ingreso_estimado) > 0 THEN regr_sxy(edad, ingreso_estimado) / sqrt(regr_sxx(edad, ingreso_estimado) * regr_syy(edad, ingreso_estimado)) END AS r FROM c
UNION ALL SELECT 'ingreso_estimado' AS var_x, 'num_lineas' AS var_y, CASE WHEN regr_count(num_lineas, ingreso_estimado) >= 2 AND regr_sxx(num_lineas, ingreso_estimado) > 0 AND regr_syy(num_lineas, ingreso_estimado) > 0 THEN regr_sxy(num_lineas, ingreso_estimado) / sqrt(regr_sxx(num_lineas, ingreso_estimado) * regr_syy(num_lineas, ingreso_estimado)) END AS r FROM c
UNION ALL SELECT 'ingreso_estimado' AS var_x, 'ingreso_estimado' AS var_y, CASE WHEN regr_count(ingreso_estimado, ingreso_estimado) >= 2 AND var_samp(ingreso_estimado) FILTER (WHERE ingreso_estimado IS NOT NULL) > 0 THEN 1.0 END AS r FROM c
UNION ALL SELECT 'ingreso_estimado' AS var_x, 'antiguedad_meses' AS var_y, CASE WHEN regr_count(antiguedad_meses, ingreso_estimado) >= 2 AND regr_sxx(antiguedad_meses, ingreso_estimado) > 0 AND regr_syy(antiguedad_meses, ingreso_estimado) > 0 THEN regr_sxy(antiguedad_meses, ingreso_estimado) / sqrt(regr_sxx(antiguedad_meses, ingreso_estimado) * regr_syy(antiguedad_meses, ingreso_estimado)) END AS r FROM c
UNION ALL SELECT 'ingreso_estimado' AS var_x, 'poblacion_zona' AS var_y, CASE WHEN regr_count(poblacion_zona, ingreso_estimado) >= 2 AND regr_sxx(poblacion_zona, ingreso_estimado) > 0 AND regr_syy(poblacion_zona, ingreso_estimado) > 0 THEN regr_sxy(poblacion_zona, ingreso_estimado) / sqrt(regr_sxx(poblacion_zona, ingreso_estimado) * regr_syy(poblacion_zona, ingreso_estimado)) END AS r FROM c
UNION ALL SELECT 'antiguedad_meses' AS var_x, 'edad' AS var_y, CASE WHEN regr_count(edad, antiguedad_meses) >= 2 AND regr_sxx(edad, antiguedad_meses) > 0 AND regr_syy(edad, antiguedad_meses) > 0 THEN regr_sxy(edad, antiguedad_meses) / sqrt(regr_sxx(edad, antiguedad_meses) * regr_syy(edad, antiguedad_meses)) END AS r FROM c
UNION ALL SELECT 'antiguedad_meses' AS var_x, 'num_lineas' AS var_y, CASE WHEN regr_count(num_lineas, antiguedad_meses) >= 2 AND regr_sxx(num_lineas, antiguedad_meses) > 0 AND regr_syy(num_lineas, antiguedad_meses) > 0 THEN regr_sxy(num_lineas, antiguedad_meses) / sqrt(regr_sxx(num_lineas, antiguedad_meses) * regr_syy(num_lineas, antiguedad_meses)) END AS r FROM c
UNION ALL SELECT 'antiguedad_meses' AS var_x, 'ingreso_estimado' AS var_y, CASE WHEN regr_count(ingreso_estimado, antiguedad_meses) >= 2 AND regr_sxx(ingreso_estimado, antiguedad_meses) > 0 AND regr_syy(ingreso_estimado, antiguedad_meses) > 0 THEN regr_sxy(ingreso_estimado, antiguedad_meses) / sqrt(regr_sxx(ingreso_estimado, antiguedad_meses) * regr_syy(ingreso_estimado, antiguedad_meses)) END AS r FROM c
UNION ALL SELECT 'antiguedad_meses' AS var_x, 'antiguedad_meses' AS var_y, CASE WHEN regr_count(antiguedad_meses, antiguedad_meses) >= 2 AND var_samp(antiguedad_meses) FILTER (WHERE antiguedad_meses IS NOT NULL) > 0 THEN 1.0 END AS r FROM c
UNION ALL SELECT 'antiguedad_meses' AS var_x, 'poblacion_zona' AS var_y, CASE WHEN regr_count(poblacion_zona, antiguedad_meses) >= 2 AND regr_sxx(poblacion_zona, antiguedad_meses) > 0 AND regr_syy(poblacion_zona, antiguedad_meses) > 0 THEN regr_sxy(poblacion_zona, antiguedad_meses) / sqrt(regr_sxx(poblacion_zona, antiguedad_meses) * regr_syy(poblacion_zona, antiguedad_meses)) END AS r FROM c
UNION ALL SELECT 'poblacion_zona' AS var_x, 'edad' AS var_y, CASE WHEN regr_count(edad, poblacion_zona) >= 2 AND regr_sxx(edad, poblacion_zona) > 0 AND regr_syy(edad, poblacion_zona) > 0 THEN regr_sxy(edad, poblacion_zona) / sqrt(regr_sxx(edad, poblacion_zona) * regr_syy(edad, poblacion_zona)) END AS r FROM c
UNION ALL SELECT 'poblacion_zona' AS var_x, 'num_lineas' AS var_y, CASE WHEN regr_count(num_lineas, poblacion_zona) >= 2 AND regr_sxx(num_lineas, poblacion_zona) > 0 AND regr_syy(num_lineas, poblacion_zona) > 0 THEN regr_sxy(num_lineas, poblacion_zona) / sqrt(regr_sxx(num_lineas, poblacion_zona) * regr_syy(num_lineas, poblacion_zona)) END AS r FROM c
UNION ALL SELECT 'poblacion_zona' AS var_x, 'ingreso_estimado' AS var_y, CASE WHEN regr_count(ingreso_estimado, poblacion_zona) >= 2 AND regr_sxx(ingreso_estimado, poblacion_zona) > 0 AND regr_syy(ingreso_estimado, poblacion_zona) > 0 THEN regr_sxy(ingreso_estimado, poblacion_zona) / sqrt(regr_sxx(ingreso_estimado, poblacion_zona) * regr_syy(ingreso_estimado, poblacion_zona)) END AS r FROM c
UNION ALL SELECT 'poblacion_zona' AS var_x, 'antiguedad_meses' AS var_y, CASE WHEN regr_count(antiguedad_meses, poblacion_zona) >= 2 AND regr_sxx(antiguedad_meses, poblacion_zona) > 0 AND regr_syy(antiguedad_meses, poblacion_zona) > 0 THEN regr_sxy(antiguedad_meses, poblacion_zona) / sqrt(regr_sxx(antiguedad_meses, poblacion_zona) * regr_syy(antiguedad_meses, poblacion_zona)) END AS r FROM c
UNION ALL SELECT 'poblacion_zona' AS var_x, 'poblacion_zona' AS var_y, CASE WHEN regr_count(poblacion_zona, poblacion_zona) >= 2 AND var_samp(poblacion_zona) FILTER (WHERE poblacion_zona IS NOT NULL) > 0 THEN 1.0 END AS r FROM c
