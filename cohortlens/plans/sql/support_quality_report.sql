SELECT "check", CAST(n_cases AS BIGINT) AS n_cases FROM (
  SELECT 'duplicate_contact_id' AS "check", (SELECT count(*) - count(DISTINCT interaccion_id) FROM soporte) AS n_cases
  UNION ALL SELECT 'null_customer', (SELECT count(*) FILTER (WHERE cliente_id IS NULL) FROM soporte)
  UNION ALL SELECT 'channel_outside_catalog', (SELECT count(*) FILTER (WHERE canal IS NULL OR canal NOT IN ('telefono', 'chat', 'tienda', 'app', 'email')) FROM soporte)
  UNION ALL SELECT 'reason_outside_catalog', (SELECT count(*) FILTER (WHERE motivo IS NULL OR motivo NOT IN ('facturacion', 'averia', 'portabilidad', 'cobertura', 'baja', 'consulta_plan', 'otros')) FROM soporte)
  UNION ALL SELECT 'resolution_outside_catalog', (SELECT count(*) FILTER (WHERE resuelto IS NULL OR resuelto NOT IN ('si', 'no')) FROM soporte)
  UNION ALL SELECT 'missing_or_zero_duration', (SELECT count(*) FILTER (WHERE duracion_seg IS NULL OR duracion_seg = 0) FROM soporte)
  UNION ALL SELECT 'blank_note', (SELECT count(*) FILTER (WHERE nota IS NULL OR regexp_full_match(nota, '\s*')) FROM soporte)
  UNION ALL SELECT 'orphan_customer', (SELECT count(*) FROM soporte s WHERE s.cliente_id IS NOT NULL AND s.cliente_id NOT IN (SELECT cliente_id FROM clientes))
) r
