WITH a AS ({{churn_analytic_table}}),
d AS (SELECT 'edad' AS variable, ever_churn AS g, edad AS v FROM a WHERE edad IS NOT NULL AND ever_churn IN (0, 1)
UNION ALL SELECT 'num_lineas' AS variable, ever_churn AS g, num_lineas AS v FROM a WHERE num_lineas IS NOT NULL AND ever_churn IN (0, 1)
UNION ALL SELECT 'ingreso_estimado' AS variable, ever_churn AS g, ingreso_estimado AS v FROM a WHERE ingreso_estimado IS NOT NULL AND ever_churn IN (0, 1)
UNION ALL SELECT 'antiguedad_meses' AS variable, ever_churn AS g, antiguedad_meses AS v FROM a WHERE antiguedad_meses IS NOT NULL AND ever_churn IN (0, 1)
UNION ALL SELECT 'poblacion_zona' AS variable, ever_churn AS g, poblacion_zona AS v FROM a WHERE poblacion_zona IS NOT NULL AND ever_churn IN (0, 1)),
r AS (SELECT variable, g, v, rank() OVER (PARTITION BY variable ORDER BY v) + (count(*) OVER (PARTITION BY variable, v) - 1) / 2.0 AS rk FROM d),
ties AS (SELECT variable, sum(power(t * 1.0, 3) - t) AS tie FROM (SELECT variable, v, count(*) AS t FROM d GROUP BY variable, v) x GROUP BY variable),
s AS (
  SELECT r.variable,
         count(*) FILTER (WHERE g = 0) * 1.0 AS n0, count(*) FILTER (WHERE g = 1) * 1.0 AS n1,
         sum(rk) FILTER (WHERE g = 0) AS r0
  FROM r GROUP BY r.variable
),
u AS (
  SELECT s.variable, s.n0, s.n1, s.r0 - s.n0 * (s.n0 + 1) / 2 AS u0,
         sqrt(s.n0 * s.n1 / 12.0 * ((s.n0 + s.n1 + 1) - ties.tie / ((s.n0 + s.n1) * (s.n0 + s.n1 - 1)))) AS sigma
  FROM s JOIN ties USING (variable)
),
z AS (SELECT variable, u0, sigma, n0, n1, greatest(abs(u0 - n0 * n1 / 2) - 0.5, 0) / sigma AS z FROM u WHERE n0 > 0 AND n1 > 0),
g AS (SELECT variable AS id, 0.5 AS a, z * z / 2 AS x FROM z WHERE sigma > 0),
p AS ({{upper_gamma_q}}),
med AS (
  SELECT variable, quantile_cont(v, 0.5) FILTER (WHERE g = 0) AS median_churn_0, quantile_cont(v, 0.5) FILTER (WHERE g = 1) AS median_churn_1
  FROM d GROUP BY variable
)
SELECT med.variable, med.median_churn_0, med.median_churn_1,
       CASE WHEN u.n0 > 0 AND u.n1 > 0 THEN u.u0 END AS statistic,
       CASE WHEN u.n0 = 0 OR u.n1 = 0 THEN NULL WHEN u.sigma <= 0 THEN 1.0 ELSE p.q END AS pvalue
FROM med LEFT JOIN u ON u.variable = med.variable LEFT JOIN p ON p.id = med.variable
ORDER BY pvalue NULLS LAST, med.variable
