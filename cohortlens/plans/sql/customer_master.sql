-- One row per customer: values that all of its rows agree on, zone attributes from the catalogue.
WITH rows AS (
  SELECT c.*, z.zona_id AS zone FROM ({{clean_customers}}) c LEFT JOIN zonas z ON z.zona_id = upper(c.zona_id)
),
agreed AS (
  SELECT cliente_id, CASE WHEN count(DISTINCT zone) = 1 THEN any_value(zone) END AS zona_id,
       CASE WHEN count(DISTINCT edad) = 1 THEN any_value(edad) END AS edad,
       CASE WHEN count(DISTINCT sexo) = 1 THEN any_value(sexo) END AS sexo,
       CASE WHEN count(DISTINCT estado_civil) = 1 THEN any_value(estado_civil) END AS estado_civil,
       CASE WHEN count(DISTINCT num_lineas) = 1 THEN any_value(num_lineas) END AS num_lineas,
       CASE WHEN count(DISTINCT tipo_plan) = 1 THEN any_value(tipo_plan) END AS tipo_plan,
       CASE WHEN count(DISTINCT tipo_dispositivo) = 1 THEN any_value(tipo_dispositivo) END AS tipo_dispositivo,
       CASE WHEN count(DISTINCT ingreso_estimado) = 1 THEN any_value(ingreso_estimado) END AS ingreso_estimado,
       CASE WHEN count(DISTINCT antiguedad_meses) = 1 THEN any_value(antiguedad_meses) END AS antiguedad_meses,
       CASE WHEN count(DISTINCT descuento_activo) = 1 THEN any_value(descuento_activo) END AS descuento_activo,
       CAST(count(DISTINCT zone) > 1 AS BIGINT) + CAST(count(DISTINCT edad) > 1 AS BIGINT) + CAST(count(DISTINCT sexo) > 1 AS BIGINT) + CAST(count(DISTINCT estado_civil) > 1 AS BIGINT) + CAST(count(DISTINCT num_lineas) > 1 AS BIGINT) + CAST(count(DISTINCT tipo_plan) > 1 AS BIGINT) + CAST(count(DISTINCT tipo_dispositivo) > 1 AS BIGINT) + CAST(count(DISTINCT ingreso_estimado) > 1 AS BIGINT) + CAST(count(DISTINCT antiguedad_meses) > 1 AS BIGINT) + CAST(count(DISTINCT descuento_activo) > 1 AS BIGINT) AS n_conflicts
  FROM rows GROUP BY cliente_id
)
SELECT a.cliente_id, a.zona_id, z.region, z.tipo_zona, z.poblacion_zona, a.edad, a.sexo, a.estado_civil, a.num_lineas, a.tipo_plan, a.tipo_dispositivo, a.ingreso_estimado, a.antiguedad_meses, a.descuento_activo,
       (SELECT count(*) FROM clientes r WHERE r.cliente_id = a.cliente_id) AS n_source_rows, a.n_conflicts
FROM agreed a LEFT JOIN zonas z ON z.zona_id = a.zona_id
