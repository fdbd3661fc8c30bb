SELECT * FROM ({{clean_customers}}) c
ORDER BY cliente_id NULLS LAST, zona_id NULLS LAST, region NULLS LAST, tipo_zona NULLS LAST, poblacion_zona NULLS LAST,
         edad NULLS LAST, sexo NULLS LAST, estado_civil NULLS LAST, num_lineas NULLS LAST, tipo_plan NULLS LAST,
         tipo_dispositivo NULLS LAST, ingreso_estimado NULLS LAST, antiguedad_meses NULLS LAST, descuento_activo NULLS LAST
LIMIT 5
