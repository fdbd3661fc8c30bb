-- Regularised upper incomplete gamma Q(a, x) by its power series, for a table g(id, a, x).
SELECT g.id,
       CASE WHEN g.x <= 0 THEN 1.0 WHEN g.x > 700 THEN 0.0
            ELSE greatest(0.0, 1.0 - (SELECT sum(exp((g.a + i) * ln(g.x) - g.x - lgamma(g.a + i + 1))) FROM range(2000) t(i))) END AS q
FROM g
