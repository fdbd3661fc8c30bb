WITH x AS (SELECT cliente_id, strftime(min(month), '%Y-%m') AS periodo FROM ({{dated_labels}}) WHERE label = 1 GROUP BY cliente_id)
SELECT b.periodo, c.tipo_plan, count(*) AS n_customers, coalesce(sum(b.total_amount), 0) AS revenue, coalesce(sum(b.total_amount), 0) / count(*) AS arpu,
       CAST(count(x.periodo) AS BIGINT) AS n_churn, coalesce(sum(b.total_amount) FILTER (WHERE x.periodo IS NOT NULL), 0) AS lost_revenue
FROM ({{billing_customer_month}}) b
LEFT JOIN ({{customer_master}}) c ON c.cliente_id = b.cliente_id
LEFT JOIN x ON x.cliente_id = b.cliente_id AND x.periodo = b.periodo
GROUP BY b.periodo, c.tipo_plan
