SELECT "check", CAST(n_cases AS BIGINT) AS n_cases FROM (
  SELECT 'duplicate_rows' AS "check", (SELECT count(*) FROM facturacion) - (SELECT count(*) FROM (SELECT DISTINCT * FROM facturacion) d) AS n_cases
  UNION ALL SELECT 'duplicate_invoice_id', (SELECT count(*) FROM facturacion) - (SELECT count(DISTINCT factura_id) FROM facturacion)
  UNION ALL SELECT 'null_customer', (SELECT count(*) FILTER (WHERE cliente_id IS NULL) FROM facturacion)
  UNION ALL SELECT 'null_amount', (SELECT count(*) FILTER (WHERE importe IS NULL) FROM facturacion)
  UNION ALL SELECT 'negative_amount', (SELECT count(*) FILTER (WHERE importe < 0) FROM facturacion)
  UNION ALL SELECT 'status_outside_catalog', (SELECT count(*) FILTER (WHERE estado_pago IS NULL OR estado_pago NOT IN ('pagado', 'pendiente', 'impagado')) FROM facturacion)
  UNION ALL SELECT 'orphan_customer', (SELECT count(*) FROM facturacion f WHERE f.cliente_id IS NOT NULL AND f.cliente_id NOT IN (SELECT cliente_id FROM clientes))
) r
