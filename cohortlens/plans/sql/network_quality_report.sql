WITH q AS (SELECT *, CAST(mes || '-01' AS DATE) AS m FROM calidad_red),
span AS (SELECT min(m) AS lo, max(m) AS hi FROM q),
calendar AS (
  SELECT z.zona_id, CAST(g.m AS DATE) AS m
  FROM zonas z, span, generate_series(span.lo, span.hi, INTERVAL 1 MONTH) AS g(m)
)
SELECT "check", CAST(n_cases AS BIGINT) AS n_cases FROM (
  SELECT 'repeated_zone_month' AS "check", (SELECT count(*) FROM q) - (SELECT count(*) FROM (SELECT DISTINCT zona_id, mes FROM q) d) AS n_cases
  UNION ALL SELECT 'null_latency', (SELECT count(*) FILTER (WHERE latencia_ms IS NULL) FROM q)
  UNION ALL SELECT 'null_coverage', (SELECT count(*) FILTER (WHERE cobertura_pct IS NULL) FROM q)
  UNION ALL SELECT 'coverage_above_100', (SELECT count(*) FILTER (WHERE cobertura_pct > 100) FROM q)
  UNION ALL SELECT 'null_complaints', (SELECT count(*) FILTER (WHERE quejas IS NULL) FROM q)
  UNION ALL SELECT 'unknown_zone', (SELECT count(*) FROM q WHERE zona_id NOT IN (SELECT zona_id FROM zonas))
  UNION ALL SELECT 'missing_zone_months', (SELECT count(*) FROM calendar c WHERE NOT EXISTS (SELECT 1 FROM q WHERE q.zona_id = c.zona_id AND q.m = c.m))
) r
