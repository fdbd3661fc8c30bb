WITH counts AS (
  SELECT 'cliente_id' AS "column", count(*) - count(cliente_id) AS n_missing, count(*) AS n FROM clientes
  UNION ALL SELECT 'zona_id', count(*) - count(zona_id), count(*) FROM clientes
  UNION ALL SELECT 'region', count(*) - count(region), count(*) FROM clientes
  UNION ALL SELECT 'tipo_zona', count(*) - count(tipo_zona), count(*) FROM clientes
  UNION ALL SELECT 'poblacion_zona', count(*) - count(poblacion_zona), count(*) FROM clientes
  UNION ALL SELECT 'edad', count(*) - count(edad), count(*) FROM clientes
  UNION ALL SELECT 'sexo', count(*) - count(sexo), count(*) FROM clientes
  UNION ALL SELECT 'estado_civil', count(*) - count(estado_civil), count(*) FROM clientes
  UNION ALL SELECT 'num_lineas', count(*) - count(num_lineas), count(*) FROM clientes
  UNION ALL SELECT 'tipo_plan', count(*) - count(tipo_plan), count(*) FROM clientes
  UNION ALL SELECT 'tipo_dispositivo', count(*) - count(tipo_dispositivo), count(*) FROM clientes
  UNION ALL SELECT 'ingreso_estimado', count(*) - count(ingreso_estimado), count(*) FROM clientes
  UNION ALL SELECT 'antiguedad_meses', count(*) - count(antiguedad_meses), count(*) FROM clientes
  UNION ALL SELECT 'descuento_activo', count(*) - count(descuento_activo), count(*) FROM clientes
)
SELECT "column", CAST(n_missing AS BIGINT) AS n_missing, n_missing * 100.0 / n AS pct_missing, 'string' AS dtype
FROM counts ORDER BY n_missing DESC, "column"
