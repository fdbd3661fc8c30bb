-- Cleaned customers left-joined to their rolled-up label.
SELECT c.cliente_id, c.zona_id, c.region, c.tipo_zona, c.poblacion_zona, c.edad, c.sexo, c.estado_civil,
       c.num_lineas, c.tipo_plan, c.tipo_dispositivo, c.ingreso_estimado, c.antiguedad_meses, c.descuento_activo,
       r.ever_churn, r.n_obs_target, r.first_target_month, r.last_target_month
FROM ({{clean_customers}}) c
LEFT JOIN ({{customer_churn_rollup}}) r ON c.cliente_id = r.cliente_id
