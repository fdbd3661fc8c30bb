SELECT q.zona_id, q.mes, z.region, z.tipo_zona, q.latency, q.outages, q.coverage, q.complaints
FROM (
  SELECT zona_id, mes, avg(latencia_ms) AS latency, max(caidas) AS outages,
         avg(CASE WHEN cobertura_pct > 100 THEN 100.0 ELSE cobertura_pct END) AS coverage, max(quejas) AS complaints
  FROM calidad_red GROUP BY zona_id, mes
) q LEFT JOIN zonas z ON q.zona_id = z.zona_id
