WITH d AS (SELECT tipo_plan, descuento_activo FROM ({{clean_customers}}) c WHERE tipo_plan IS NOT NULL AND descuento_activo IS NOT NULL),
grid AS (SELECT p.tipo_plan, f.descuento_activo FROM (SELECT DISTINCT tipo_plan FROM d) p, (SELECT DISTINCT descuento_activo FROM d) f)
SELECT g.tipo_plan, g.descuento_activo, CAST(count(d.tipo_plan) AS BIGINT) AS n
FROM grid g LEFT JOIN d ON g.tipo_plan = d.tipo_plan AND g.descuento_activo = d.descuento_activo
GROUP BY g.tipo_plan, g.descuento_activo ORDER BY g.tipo_plan, g.descuento_activo
