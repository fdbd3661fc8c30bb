WITH latest AS (SELECT CAST(date_trunc('month', max(CAST(fecha AS DATE))) AS DATE) AS m FROM churn_target),
bills AS (SELECT cliente_id, any_unpaid, data_mb, date_diff('month', CAST(periodo || '-01' AS DATE), m) AS age FROM ({{billing_customer_month}}), latest),
calls AS (SELECT s.*, date_diff('month', month, m) AS age FROM ({{support_customer_month}}) s, latest),
net AS (SELECT zona_id, sum(outages) AS outages FROM ({{network_zone_month}}), latest
        WHERE date_diff('month', CAST(mes || '-01' AS DATE), m) BETWEEN 0 AND 2 GROUP BY zona_id),
left_already AS (SELECT cliente_id FROM ({{customer_churn_labels}}) WHERE label = 1)
SELECT c.cliente_id, m AS as_of_month,
       (SELECT count(*) FROM bills b WHERE b.cliente_id = c.cliente_id AND age BETWEEN 0 AND 2 AND any_unpaid) AS unpaid_months,
       (SELECT CAST(coalesce(sum(n_contacts), 0) AS BIGINT) FROM calls s WHERE s.cliente_id = c.cliente_id AND age BETWEEN 0 AND 2) AS n_contacts,
       (SELECT CAST(coalesce(sum(n_unresolved), 0) AS BIGINT) FROM calls s WHERE s.cliente_id = c.cliente_id AND age BETWEEN 0 AND 2) AS n_unresolved,
       (SELECT CAST(coalesce(sum(n_cancel_intent), 0) AS BIGINT) FROM calls s WHERE s.cliente_id = c.cliente_id AND age BETWEEN 0 AND 2) AS n_cancel_intent,
       (SELECT avg(data_mb) FROM bills b WHERE b.cliente_id = c.cliente_id AND age BETWEEN 0 AND 2)
         / nullif((SELECT avg(data_mb) FROM bills b WHERE b.cliente_id = c.cliente_id AND age BETWEEN 3 AND 5), 0) AS data_ratio,
       CAST(net.outages AS BIGINT) AS zone_outages
FROM ({{customer_master}}) c CROSS JOIN latest LEFT JOIN net ON net.zona_id = c.zona_id
WHERE c.cliente_id NOT IN (SELECT cliente_id FROM left_already)
