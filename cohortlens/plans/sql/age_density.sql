WITH v AS (SELECT edad AS x FROM ({{clean_customers}}) c WHERE edad IS NOT NULL),
s AS (SELECT count(*) * 1.0 AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
h AS (SELECT n, sd, lo, hi, sd * power(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
pts AS (SELECT i AS point, CASE WHEN i = 199 THEN hi ELSE lo + i * ((hi - lo) / 199) END AS g FROM range(200) t(i), h)
SELECT pts.point, pts.g AS x,
       sum(exp(-power(pts.g - v.x, 2) / (2 * h.h * h.h))) / (h.n * h.h * sqrt(2 * pi())) AS density,
       sum(exp(-power(pts.g - v.x, 2) / (2 * h.h * h.h))) / (h.n * h.h * sqrt(2 * pi())) * h.n * (h.hi - h.lo) / 20 AS scaled
FROM pts, h, v GROUP BY pts.point, pts.g, h.n, h.h, h.hi, h.lo ORDER BY pts.point
