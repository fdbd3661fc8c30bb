WITH b AS (SELECT cliente_id, CAST(periodo || '-01' AS DATE) AS month, total_amount FROM ({{billing_customer_month}}) WHERE total_amount > 0),
c AS (
  SELECT b.cliente_id, round(b.total_amount / p.total_amount, 6) AS change, e.churned,
         EXISTS (SELECT 1 FROM ({{support_customer_month}}) s WHERE s.cliente_id = b.cliente_id AND s.month = e.month) AS contacted
  FROM b JOIN b p ON p.cliente_id = b.cliente_id AND p.month = b.month - INTERVAL 1 MONTH
  JOIN ({{exposed_months}}) e ON e.cliente_id = b.cliente_id AND e.month = b.month + INTERVAL 1 MONTH
),
r AS (SELECT *, count(*) OVER (ORDER BY change) AS r, count(*) OVER () AS n FROM c)
SELECT (10 * r + n - 1) // n AS change_group, min(change) AS lowest_change, max(change) AS highest_change, count(*) AS n_bills,
       CAST(count(*) FILTER (WHERE contacted) AS BIGINT) AS n_contacted, CAST(count(*) FILTER (WHERE churned) AS BIGINT) AS n_churn,
       100.0 * count(*) FILTER (WHERE contacted) / count(*) AS contact_rate, 100.0 * count(*) FILTER (WHERE churned) / count(*) AS churn_rate
FROM r GROUP BY 1
