SELECT cliente_id, periodo, count(*) AS n_invoices, sum(importe) AS total_amount, sum(minutos_voz) AS minutes,
       sum(datos_mb) AS data_mb, coalesce(bool_or(lower(trim(estado_pago)) = 'impagado'), false) AS any_unpaid
FROM (SELECT DISTINCT * FROM facturacion WHERE cliente_id IS NOT NULL) f
GROUP BY cliente_id, periodo
