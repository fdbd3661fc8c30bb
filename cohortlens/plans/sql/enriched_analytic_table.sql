WITH b AS (
  SELECT cliente_id, avg(total_amount) AS avg_monthly_amount, count(*) FILTER (WHERE any_unpaid) AS unpaid_months
  FROM ({{billing_customer_month}}) m GROUP BY cliente_id
),
s AS (SELECT cliente_id, sum(n_contacts) AS contacts FROM ({{support_customer_month}}) m GROUP BY cliente_id),
z AS (SELECT zona_id, avg(latency) AS zone_avg_latency FROM ({{network_zone_month}}) m GROUP BY zona_id)
SELECT a.cliente_id, a.ever_churn, b.avg_monthly_amount, CAST(b.unpaid_months AS BIGINT) AS unpaid_months,
       CAST(coalesce(s.contacts, 0) AS BIGINT) AS support_contacts, z.zone_avg_latency
FROM ({{churn_analytic_table}}) a
LEFT JOIN b ON a.cliente_id = b.cliente_id
LEFT JOIN s ON a.cliente_id = s.cliente_id
LEFT JOIN z ON a.zona_id = z.zona_id
