WITH c AS (SELECT * FROM clientes),
p AS (SELECT cliente_id, fecha, CASE WHEN regexp_full_match(churn, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(churn AS DOUBLE) END AS label FROM churn_target),
t AS (
  SELECT
    (SELECT count(*) FROM c) - (SELECT count(*) FROM (SELECT DISTINCT * FROM c) d) AS clientes_duplicados_exactos,
    (SELECT count(*) FROM c) - (SELECT count(*) FROM (SELECT DISTINCT cliente_id FROM c) d) AS cliente_id_duplicado,
    (SELECT count(*) FILTER (WHERE sexo IS NULL OR sexo NOT IN ('M', 'F')) FROM c) AS sexo_fuera_catalogo,
    (SELECT count(*) FILTER (WHERE estado_civil IS NULL OR estado_civil NOT IN ('Soltero/a', 'Casado/a', 'Divorciado/a')) FROM c) AS estado_civil_fuera_catalogo,
    (SELECT count(*) FILTER (WHERE regexp_full_match(antiguedad_meses, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND CAST(antiguedad_meses AS DOUBLE) < 0) FROM c) AS antiguedad_negativa,
    (SELECT count(*) FILTER (WHERE zona_id = 'Z99') FROM c) AS zona_id_Z99,
    (SELECT count(*) FROM p) - (SELECT count(*) FROM (SELECT DISTINCT cliente_id, fecha FROM p) d) AS churn_target_duplicado_cliente_fecha,
    (SELECT count(*) FILTER (WHERE label IS NULL OR label NOT IN (0, 1)) FROM p) AS churn_fuera_catalogo
)
SELECT "check", CAST(n_cases AS BIGINT) AS n_cases FROM (
  SELECT 'clientes_duplicados_exactos' AS "check", clientes_duplicados_exactos AS n_cases FROM t
  UNION ALL SELECT 'cliente_id_duplicado', cliente_id_duplicado FROM t
  UNION ALL SELECT 'sexo_fuera_catalogo', sexo_fuera_catalogo FROM t
  UNION ALL SELECT 'estado_civil_fuera_catalogo', estado_civil_fuera_catalogo FROM t
  UNION ALL SELECT 'antiguedad_negativa', antiguedad_negativa FROM t
  UNION ALL SELECT 'zona_id_Z99', zona_id_Z99 FROM t
  UNION ALL SELECT 'churn_target_duplicado_cliente_fecha', churn_target_duplicado_cliente_fecha FROM t
  UNION ALL SELECT 'churn_fuera_catalogo', churn_fuera_catalogo FROM t
) r
