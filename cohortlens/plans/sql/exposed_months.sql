-- Labelled customer-months up to and including the first churn month.
SELECT m.cliente_id, m.month, m.churned
FROM (SELECT cliente_id, month, max(label) = 1 AS churned FROM ({{dated_labels}}) WHERE label IN (0, 1) GROUP BY 1, 2) m
WHERE NOT EXISTS (SELECT 1 FROM ({{dated_labels}}) e WHERE e.cliente_id = m.cliente_id AND e.label = 1 AND e.month < m.month)
