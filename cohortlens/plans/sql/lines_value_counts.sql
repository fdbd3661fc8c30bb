SELECT num_lineas, count(*) AS n FROM ({{clean_customers}}) c WHERE num_lineas IS NOT NULL GROUP BY num_lineas ORDER BY num_lineas
