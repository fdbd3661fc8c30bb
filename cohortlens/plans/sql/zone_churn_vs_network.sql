SELECT s.zona_id, s.month, s.n_customers, s.n_churn, 100.0 * s.n_churn / s.n_customers AS churn_rate, n.latency, n.outages, n.coverage, n.complaints
FROM (
  SELECT c.zona_id, e.month, count(*) AS n_customers, CAST(count(*) FILTER (WHERE e.churned) AS BIGINT) AS n_churn
  FROM ({{exposed_months}}) e JOIN ({{customer_master}}) c ON c.cliente_id = e.cliente_id AND c.zona_id IS NOT NULL
  GROUP BY 1, 2
) s LEFT JOIN ({{network_zone_month}}) n ON n.zona_id = s.zona_id AND n.mes = strftime(s.month - INTERVAL 1 MONTH, '%Y-%m')
