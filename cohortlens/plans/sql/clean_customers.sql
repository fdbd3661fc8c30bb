-- Cleaned customers: exact duplicates removed, numbers coerced, catalogs and tenure enforced.
SELECT
  cliente_id, zona_id, region, tipo_zona,
  CASE WHEN regexp_full_match(poblacion_zona, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(poblacion_zona AS DOUBLE) END AS poblacion_zona,
  CASE WHEN regexp_full_match(edad, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(edad AS DOUBLE) END AS edad,
  CASE WHEN sexo IN ('M', 'F') THEN sexo END AS sexo,
  CASE WHEN estado_civil IN ('Soltero/a', 'Casado/a', 'Divorciado/a') THEN estado_civil END AS estado_civil,
  CASE WHEN regexp_full_match(num_lineas, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(num_lineas AS DOUBLE) END AS num_lineas,
  tipo_plan, tipo_dispositivo,
  CASE WHEN regexp_full_match(ingreso_estimado, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(ingreso_estimado AS DOUBLE) END AS ingreso_estimado,
  CASE WHEN regexp_full_match(antiguedad_meses, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        AND CAST(antiguedad_meses AS DOUBLE) >= 0 THEN CAST(antiguedad_meses AS DOUBLE) END AS antiguedad_meses,
  CASE WHEN regexp_full_match(descuento_activo, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(descuento_activo AS DOUBLE) END AS descuento_activo
FROM (SELECT DISTINCT * FROM clientes) deduped
