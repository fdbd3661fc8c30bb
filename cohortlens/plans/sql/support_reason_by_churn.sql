WITH r AS (SELECT cliente_id, ever_churn FROM ({{customer_churn_rollup}}) x WHERE ever_churn IS NOT NULL),
c AS (
  SELECT r.ever_churn, s.motivo, count(*) AS n_contacts
  FROM soporte s JOIN r ON s.cliente_id = r.cliente_id
  GROUP BY r.ever_churn, s.motivo
),
k AS (SELECT ever_churn, count(*) AS n_customers FROM r GROUP BY ever_churn)
SELECT c.ever_churn, c.motivo, c.n_contacts,
       c.n_contacts * 100.0 / sum(c.n_contacts) OVER (PARTITION BY c.ever_churn) AS pct_of_class,
       c.n_contacts * 1.0 / k.n_customers AS contacts_per_customer
FROM c JOIN k ON c.ever_churn = k.ever_churn
ORDER BY c.ever_churn, c.n_contacts DESC, c.motivo
