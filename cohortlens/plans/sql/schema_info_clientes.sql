SELECT CAST(position AS BIGINT) AS position, "column", non_null, 'string' AS dtype FROM (
  SELECT 0 AS position, 'cliente_id' AS "column", count(cliente_id) AS non_null FROM clientes
  UNION ALL SELECT 1, 'zona_id', count(zona_id) FROM clientes
  UNION ALL SELECT 2, 'region', count(region) FROM clientes
  UNION ALL SELECT 3, 'tipo_zona', count(tipo_zona) FROM clientes
  UNION ALL SELECT 4, 'poblacion_zona', count(poblacion_zona) FROM clientes
  UNION ALL SELECT 5, 'edad', count(edad) FROM clientes
  UNION ALL SELECT 6, 'sexo', count(sexo) FROM clientes
  UNION ALL SELECT 7, 'estado_civil', count(estado_civil) FROM clientes
  UNION ALL SELECT 8, 'num_lineas', count(num_lineas) FROM clientes
  UNION ALL SELECT 9, 'tipo_plan', count(tipo_plan) FROM clientes
  UNION ALL SELECT 10, 'tipo_dispositivo', count(tipo_dispositivo) FROM clientes
  UNION ALL SELECT 11, 'ingreso_estimado', count(ingreso_estimado) FROM clientes
  UNION ALL SELECT 12, 'antiguedad_meses', count(antiguedad_meses) FROM clientes
  UNION ALL SELECT 13, 'descuento_activo', count(descuento_activo) FROM clientes
) s ORDER BY position
