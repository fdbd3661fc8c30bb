WITH p AS (SELECT cliente_id, min(month) AS a, max(month) AS b, min(month) FILTER (WHERE label = 1) AS x FROM ({{dated_labels}}) GROUP BY cliente_id),
d AS (SELECT c.tipo_plan, date_diff('month', a, coalesce(x, b)) AS t, x IS NOT NULL AS churned
      FROM p JOIN ({{customer_master}}) c ON c.cliente_id = p.cliente_id WHERE c.tipo_plan IS NOT NULL),
g AS (SELECT tipo_plan, unnest(range(max(t) + 1)) AS t FROM d GROUP BY tipo_plan),
r AS (SELECT g.tipo_plan, g.t, (SELECT count(*) FROM d WHERE d.tipo_plan = g.tipo_plan AND d.t >= g.t) AS n_at_risk,
             (SELECT count(*) FROM d WHERE d.tipo_plan = g.tipo_plan AND d.t = g.t AND churned) AS n_churn FROM g)
SELECT tipo_plan, t AS months_since_start, n_at_risk, n_churn,
       (SELECT product(1 - q.n_churn / q.n_at_risk) FROM r q WHERE q.tipo_plan = r.tipo_plan AND q.t <= r.t) AS survival
FROM r
