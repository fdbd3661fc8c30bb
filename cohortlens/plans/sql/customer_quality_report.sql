WITH c AS (SELECT * FROM clientes),
t AS (
  SELECT
    (SELECT count(*) FROM c) - (SELECT count(*) FROM (SELECT DISTINCT * FROM c) d) AS duplicados_fila_completa,
    (SELECT count(*) FROM c) - (SELECT count(*) FROM (SELECT DISTINCT cliente_id FROM c) d) AS cliente_id_duplicado,
    (SELECT count(*) FILTER (WHERE sexo IS NULL OR sexo NOT IN ('M', 'F')) FROM c) AS sexo_fuera_catalogo,
    (SELECT count(*) FILTER (WHERE estado_civil IS NULL OR estado_civil NOT IN ('Soltero/a', 'Casado/a', 'Divorciado/a')) FROM c) AS estado_civil_fuera_catalogo,
    (SELECT count(*) FILTER (WHERE regexp_full_match(antiguedad_meses, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND CAST(antiguedad_meses AS DOUBLE) < 0) FROM c) AS antiguedad_negativa,
    (SELECT count(*) FILTER (WHERE edad IS NULL) FROM c) AS edad_faltante,
    (SELECT count(*) FILTER (WHERE ingreso_estimado IS NULL) FROM c) AS ingreso_faltante,
    (SELECT count(*) FILTER (WHERE zona_id = 'Z99') FROM c) AS zona_id_Z99
)
SELECT "check", CAST(n_cases AS BIGINT) AS n_cases FROM (
  SELECT 'duplicados_fila_completa' AS "check", duplicados_fila_completa AS n_cases FROM t
  UNION ALL SELECT 'cliente_id_duplicado', cliente_id_duplicado FROM t
  UNION ALL SELECT 'sexo_fuera_catalogo', sexo_fuera_catalogo FROM t
  UNION ALL SELECT 'estado_civil_fuera_catalogo', estado_civil_fuera_catalogo FROM t
  UNION ALL SELECT 'antiguedad_negativa', antiguedad_negativa FROM t
  UNION ALL SELECT 'edad_faltante', edad_faltante FROM t
  UNION ALL SELECT 'ingreso_faltante', ingreso_faltante FROM t
  UNION ALL SELECT 'zona_id_Z99', zona_id_Z99 FROM t
) r
