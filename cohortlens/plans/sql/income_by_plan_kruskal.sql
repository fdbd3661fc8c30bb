WITH d AS (
  SELECT tipo_plan AS g, ingreso_estimado AS v FROM ({{clean_customers}}) c WHERE tipo_plan IN ('Prepago', 'Contrato', 'Premium') AND ingreso_estimado IS NOT NULL
),
r AS (SELECT g, v, rank() OVER (ORDER BY v) + (count(*) OVER (PARTITION BY v) - 1) / 2.0 AS rk FROM d),
tot AS (SELECT count(*) * 1.0 AS n FROM d),
ties AS (SELECT coalesce(sum(power(t * 1.0, 3) - t), 0.0) AS tie FROM (SELECT count(*) AS t FROM d GROUP BY v) x),
gs AS (SELECT g, count(*) AS ng, sum(rk) AS rg FROM r GROUP BY g),
h AS (
  SELECT count(*) AS groups,
         sum(ng * power(rg / ng - (tot.n + 1) / 2.0, 2)) * 12.0 / (tot.n * (tot.n + 1)) AS num
  FROM gs, tot GROUP BY tot.n
),
res AS (
  SELECT CASE WHEN h.groups = 3 AND tot.n > 1 AND 1 - ties.tie / (power(tot.n, 3) - tot.n) > 1e-15
              THEN h.num / (1 - ties.tie / (power(tot.n, 3) - tot.n)) END AS h,
         CAST(tot.n AS BIGINT) AS n, ties.tie AS tie_term
  FROM tot, ties LEFT JOIN h ON true
),
g AS (SELECT 1 AS id, 2 / 2.0 AS a, h / 2.0 AS x FROM res WHERE h IS NOT NULL),
p AS ({{upper_gamma_q}})
SELECT res.h, CAST(2 AS BIGINT) AS dof, p.q AS pvalue, res.n, res.tie_term FROM res LEFT JOIN p ON true
