-- Monthly churn rate: per panel month, customers with a valid label that month (latest load per
-- customer-month, ties to the higher label), how many of them churned, and the rate in percent.
WITH typed AS (
  SELECT cliente_id, CAST(fecha AS DATE) AS month,
         CASE WHEN regexp_full_match(churn, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(churn AS DOUBLE) END AS label,
         fecha_carga
  FROM churn_target WHERE cliente_id IS NOT NULL AND fecha IS NOT NULL
),
months AS (
  SELECT month, label FROM (
    SELECT *, row_number() OVER (PARTITION BY cliente_id, month ORDER BY fecha_carga DESC, label DESC) AS rn
    FROM typed WHERE label IN (0.0, 1.0)) ranked
  WHERE rn = 1
)
SELECT month, count(*) AS n_customers, CAST(sum(label) AS BIGINT) AS n_churn,
       100.0 * sum(label) / count(*) AS churn_rate
FROM months
GROUP BY month
ORDER BY month
