SELECT tipo_plan, count(*) AS count, quantile_cont(ingreso_estimado, 0.5) AS median, avg(ingreso_estimado) AS mean
FROM ({{clean_customers}}) c
WHERE tipo_plan IS NOT NULL AND ingreso_estimado IS NOT NULL
GROUP BY tipo_plan ORDER BY median, tipo_plan
