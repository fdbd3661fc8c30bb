WITH p AS (SELECT cliente_id, month, fecha_carga, CAST(label AS BIGINT) AS label FROM ({{dated_labels}}) WHERE label IN (0, 1)),
m AS (SELECT cliente_id, month, max_by(label, (fecha_carga, label)) AS label FROM p GROUP BY 1, 2),
k AS (
  SELECT m.cliente_id, m.month, p.month AS earlier, max_by(p.label, (p.fecha_carga, p.label)) AS known
  FROM m JOIN p ON p.cliente_id = m.cliente_id AND p.month < m.month AND p.fecha_carga < CAST(m.month AS TIMESTAMP) AT TIME ZONE 'UTC'
  GROUP BY 1, 2, 3
)
SELECT m.cliente_id, m.month, any_value(m.label) AS label, count(k.earlier) AS n_known, CAST(coalesce(sum(k.known), 0) AS BIGINT) AS n_known_churn,
       max(k.earlier) AS last_known_month, max_by(k.known, k.earlier) AS last_known_label
FROM m LEFT JOIN k ON k.cliente_id = m.cliente_id AND k.month = m.month
GROUP BY m.cliente_id, m.month
