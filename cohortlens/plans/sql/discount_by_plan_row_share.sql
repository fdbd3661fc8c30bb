SELECT tipo_plan, descuento_activo, round_even(n * 1.0 / sum(n) OVER (PARTITION BY tipo_plan), 3) AS share
FROM ({{discount_by_plan_crosstab}}) t
ORDER BY tipo_plan, descuento_activo
