WITH v AS (SELECT edad AS x FROM ({{clean_customers}}) c WHERE edad IS NOT NULL),
b AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, count(*) AS n
  FROM v
),
bins AS (
  SELECT i AS bin, b.lo + i * ((b.hi - b.lo) / 20) AS lower,
         CASE WHEN i + 1 = 20 THEN b.hi ELSE b.lo + (i + 1) * ((b.hi - b.lo) / 20) END AS upper
  FROM range(20) t(i), b WHERE b.n > 0
)
SELECT bins.bin, bins.lower, bins.upper,
       (SELECT count(*) FROM v WHERE v.x >= bins.lower AND (v.x < bins.upper OR (bins.bin = 19 AND v.x <= bins.upper))) AS n
FROM bins ORDER BY bins.bin
