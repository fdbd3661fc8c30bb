WITH a AS ({{churn_analytic_table}})
SELECT variable, chi2, pvalue, cramers_v FROM (
WITH src AS (SELECT 'tipo_plan' AS variable, tipo_plan AS xv, ever_churn AS yv FROM a WHERE tipo_plan IS NOT NULL AND ever_churn IS NOT NULL
UNION ALL SELECT 'tipo_zona' AS variable, tipo_zona AS xv, ever_churn AS yv FROM a WHERE tipo_zona IS NOT NULL AND ever_churn IS NOT NULL
UNION ALL SELECT 'region' AS variable, region AS xv, ever_churn AS yv FROM a WHERE region IS NOT NULL AND ever_churn IS NOT NULL
UNION ALL SELECT 'tipo_dispositivo' AS variable, tipo_dispositivo AS xv, ever_churn AS yv FROM a WHERE tipo_dispositivo IS NOT NULL AND ever_churn IS NOT NULL
UNION ALL SELECT 'descuento_activo' AS variable, CAST(descuento_activo AS VARCHAR) AS xv, ever_churn AS yv FROM a WHERE descuento_activo IS NOT NULL AND ever_churn IS NOT NULL
UNION ALL SELECT 'estado_civil' AS variable, estado_civil AS xv, ever_churn AS yv FROM a WHERE estado_civil IS NOT NULL AND ever_churn IS NOT NULL
UNION ALL SELECT 'sexo' AS variable, sexo AS xv, ever_churn AS yv FROM a WHERE sexo IS NOT NULL AND ever_churn IS NOT NULL),
cells AS (SELECT variable, xv, yv, count(*) AS o FROM src GROUP BY variable, xv, yv),
rt AS (SELECT variable, xv, sum(o) AS r FROM cells GROUP BY variable, xv),
ct AS (SELECT variable, yv, sum(o) AS c FROM cells GROUP BY variable, yv),
st AS (SELECT rt.variable, sum(r) AS n, count(*) AS nr FROM rt GROUP BY rt.variable),
sc AS (SELECT variable, count(*) AS nc FROM ct GROUP BY variable),
grid AS (
  SELECT rt.variable, rt.xv, ct.yv, rt.r, ct.c, coalesce(cells.o, 0) AS o, st.n, st.nr, sc.nc,
         (st.nr - 1) * (sc.nc - 1) AS dof, rt.r * ct.c * 1.0 / st.n AS e
  FROM rt JOIN ct ON rt.variable = ct.variable
  JOIN st ON st.variable = rt.variable JOIN sc ON sc.variable = rt.variable
  LEFT JOIN cells ON cells.variable = rt.variable AND cells.xv = rt.xv AND cells.yv = ct.yv
),
chi AS (
  SELECT variable, n, nr, nc, dof,
         CASE WHEN dof = 0 THEN 0.0
              ELSE sum(CASE WHEN dof = 1 THEN power(greatest(abs(o - e) - 0.5, 0), 2) ELSE power(o - e, 2) END / e) END AS chi2
  FROM grid GROUP BY variable, n, nr, nc, dof
),
g AS (SELECT variable AS id, dof / 2.0 AS a, chi2 / 2.0 AS x FROM chi WHERE dof > 0),
p AS ({{upper_gamma_q}})
SELECT chi.variable, chi.chi2, CAST(chi.dof AS BIGINT) AS dof,
       CASE WHEN chi.dof = 0 THEN 1.0 ELSE p.q END AS pvalue,
       sqrt((chi.chi2 / chi.n) / greatest(least(chi.nr - 1, chi.nc - 1), 1)) AS cramers_v,
       CAST(chi.n AS BIGINT) AS n
FROM chi LEFT JOIN p ON p.id = chi.variable
) s ORDER BY pvalue NULLS LAST, variable
