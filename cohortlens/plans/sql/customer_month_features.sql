-- Customer-month modelling table: each labelled customer-month (latest load's valid label, ties to the higher label)
-- with the customer's static attributes and billing, support and zone network figures of the one to three months before.
-- Tenure is counted back from the last panel month; history is NULL before its source begins.
WITH cust AS (
{{clean_customers}}
),
one_cust AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cliente_id
      ORDER BY zona_id NULLS FIRST, region NULLS FIRST, tipo_zona NULLS FIRST, poblacion_zona NULLS FIRST,
               edad NULLS FIRST, sexo NULLS FIRST, estado_civil NULLS FIRST, num_lineas NULLS FIRST,
               tipo_plan NULLS FIRST, tipo_dispositivo NULLS FIRST, ingreso_estimado NULLS FIRST,
               antiguedad_meses NULLS FIRST, descuento_activo NULLS FIRST) AS rn
    FROM cust) ranked
  WHERE rn = 1
),
typed AS (
  SELECT cliente_id, CAST(fecha AS DATE) AS month,
         CASE WHEN regexp_full_match(churn, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(churn AS DOUBLE) END AS label,
         fecha_carga
  FROM churn_target WHERE cliente_id IS NOT NULL AND fecha IS NOT NULL
),
months AS (
  SELECT cliente_id, month, label, year(month) * 12 + month(month) - 1 AS mi FROM (
    SELECT *, row_number() OVER (PARTITION BY cliente_id, month ORDER BY fecha_carga DESC, label DESC) AS rn
    FROM typed WHERE label IN (0.0, 1.0)) ranked
  WHERE rn = 1
),
bm AS (
  SELECT *, year(CAST(periodo || '-01' AS DATE)) * 12 + month(CAST(periodo || '-01' AS DATE)) - 1 AS smi
  FROM ({{billing_customer_month}}) b
),
bh AS (
  SELECT m.cliente_id, m.mi,
         max(CASE WHEN b.smi = m.mi - 1 THEN b.total_amount END) AS prev_amount,
         max(CASE WHEN b.smi = m.mi - 1 THEN CAST(b.any_unpaid AS DOUBLE) END) AS prev_unpaid,
         CAST(count(*) FILTER (WHERE b.any_unpaid) AS DOUBLE) AS unpaid_months_3m,
         sum(b.total_amount) AS amount_3m
  FROM months m JOIN bm b ON b.cliente_id = m.cliente_id AND b.smi BETWEEN m.mi - 3 AND m.mi - 1
  GROUP BY m.cliente_id, m.mi
),
sm AS (
  SELECT *, year(month) * 12 + month(month) - 1 AS smi FROM ({{support_customer_month}}) s
),
sh AS (
  SELECT m.cliente_id, m.mi,
         CAST(sum(s.n_contacts) AS DOUBLE) AS contacts_3m,
         CAST(sum(s.n_cancel_intent) AS DOUBLE) AS cancel_intent_3m,
         CAST(sum(s.n_unresolved) AS DOUBLE) AS unresolved_3m
  FROM months m JOIN sm s ON s.cliente_id = m.cliente_id AND s.smi BETWEEN m.mi - 3 AND m.mi - 1
  GROUP BY m.cliente_id, m.mi
),
nm AS (
  SELECT zona_id, year(CAST(mes || '-01' AS DATE)) * 12 + month(CAST(mes || '-01' AS DATE)) - 1 AS smi, latency, outages
  FROM ({{network_zone_month}}) n
)
SELECT m.cliente_id, m.month, m.mi, m.label,
       c.tipo_plan, c.tipo_zona, c.tipo_dispositivo, c.sexo, c.estado_civil, c.region,
       c.edad, c.num_lineas, c.ingreso_estimado,
       CASE WHEN c.antiguedad_meses - (s.extract_mi - m.mi) >= 0 THEN c.antiguedad_meses - (s.extract_mi - m.mi) END AS antiguedad_meses, c.descuento_activo, c.poblacion_zona,
       bh.prev_amount, bh.prev_unpaid,
       CASE WHEN m.mi > s.billing_mi THEN coalesce(bh.unpaid_months_3m, 0.0) END AS unpaid_months_3m,
       CASE WHEN m.mi > s.billing_mi THEN coalesce(bh.amount_3m, 0.0) END AS amount_3m,
       CASE WHEN m.mi > s.support_mi THEN coalesce(sh.contacts_3m, 0.0) END AS contacts_3m,
       CASE WHEN m.mi > s.support_mi THEN coalesce(sh.cancel_intent_3m, 0.0) END AS cancel_intent_3m,
       CASE WHEN m.mi > s.support_mi THEN coalesce(sh.unresolved_3m, 0.0) END AS unresolved_3m,
       nm.latency AS prev_latency,
       CAST(nm.outages AS DOUBLE) AS prev_outages,
       coalesce(CAST(m.mi > s.billing_mi AS DOUBLE), 0.0) AS billing_known,
       coalesce(CAST(m.mi > s.support_mi AS DOUBLE), 0.0) AS support_known
FROM months m
CROSS JOIN (SELECT (SELECT max(year(month) * 12 + month(month) - 1) FROM typed) AS extract_mi,
                   (SELECT min(smi) FROM bm) AS billing_mi, (SELECT min(smi) FROM sm) AS support_mi) s
LEFT JOIN one_cust c ON c.cliente_id = m.cliente_id
LEFT JOIN bh ON bh.cliente_id = m.cliente_id AND bh.mi = m.mi
LEFT JOIN sh ON sh.cliente_id = m.cliente_id AND sh.mi = m.mi
LEFT JOIN nm ON nm.zona_id = c.zona_id AND nm.smi = m.mi - 1
