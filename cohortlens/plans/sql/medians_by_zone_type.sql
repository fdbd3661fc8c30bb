SELECT tipo_zona,
       round_even(quantile_cont(ingreso_estimado, 0.5), 2) AS ingreso_estimado,
       round_even(quantile_cont(num_lineas, 0.5), 2) AS num_lineas,
       round_even(quantile_cont(antiguedad_meses, 0.5), 2) AS antiguedad_meses
FROM ({{clean_customers}}) c
WHERE tipo_zona IS NOT NULL
GROUP BY tipo_zona ORDER BY tipo_zona
