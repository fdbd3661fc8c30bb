SELECT n, q1, median, q3, whisker_low, whisker_high, n_outliers FROM (
WITH v AS (SELECT 1 AS k, antiguedad_meses AS x FROM ({{clean_customers}}) c WHERE antiguedad_meses IS NOT NULL),
q AS (
  SELECT k, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY k
)
SELECT q.k, q.n, q.q1, q.median, q.q3,
       least(q.q1, min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1))) AS whisker_low,
       greatest(q.q3, max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1))) AS whisker_high,
       CAST(count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS n_outliers
FROM v JOIN q ON v.k = q.k
GROUP BY q.k, q.n, q.q1, q.median, q.q3
) s
