SELECT cliente_id, ingreso_estimado,
       rank() OVER (ORDER BY ingreso_estimado) + (count(*) OVER (PARTITION BY ingreso_estimado) - 1) / 2.0 AS rank
FROM ({{clean_customers}}) c WHERE ingreso_estimado IS NOT NULL
