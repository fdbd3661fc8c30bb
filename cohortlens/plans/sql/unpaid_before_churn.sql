WITH l AS (
  SELECT cliente_id, CAST(fecha AS DATE) AS month,
         CASE WHEN regexp_full_match(churn, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(churn AS DOUBLE) END AS label
  FROM churn_target WHERE cliente_id IS NOT NULL
),
c AS (SELECT cliente_id, max(label) AS ever_churn, min(month) FILTER (WHERE label = 1) AS first_churn FROM l GROUP BY cliente_id),
m AS (SELECT cliente_id, CAST(periodo || '-01' AS DATE) AS month, any_unpaid FROM ({{billing_customer_month}}) b),
g AS (
  SELECT m.cliente_id, m.any_unpaid,
         CASE WHEN c.first_churn IS NOT NULL AND m.month < c.first_churn AND m.month >= c.first_churn - INTERVAL 3 MONTH THEN 'churner_before_churn'
              WHEN c.ever_churn = 0 THEN 'non_churner' END AS "group"
  FROM m JOIN c ON m.cliente_id = c.cliente_id
)
SELECT "group", count(DISTINCT cliente_id) AS n_customers, count(*) AS n_months,
       CAST(count(*) FILTER (WHERE any_unpaid) AS BIGINT) AS n_unpaid_months,
       count(*) FILTER (WHERE any_unpaid) * 1.0 / count(*) AS unpaid_share
FROM g WHERE "group" IS NOT NULL GROUP BY "group" ORDER BY "group"
