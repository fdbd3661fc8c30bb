SELECT estado_civil, count(*) AS count, quantile_cont(num_lineas, 0.5) AS median, avg(num_lineas) AS mean
FROM ({{clean_customers}}) c
WHERE estado_civil IS NOT NULL AND num_lineas IS NOT NULL
GROUP BY estado_civil ORDER BY median, estado_civil
