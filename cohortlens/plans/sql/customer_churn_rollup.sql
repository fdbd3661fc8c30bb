-- Panel rolled up per customer key.
SELECT cliente_id,
       max(label) AS ever_churn,
       count(*) AS n_obs_target,
       min(month) AS first_target_month,
       max(month) AS last_target_month
FROM (
  SELECT cliente_id,
         CASE WHEN regexp_full_match(churn, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(churn AS DOUBLE) END AS label,
         CAST(fecha AS DATE) AS month
  FROM churn_target
  WHERE cliente_id IS NOT NULL
) p
GROUP BY cliente_id
