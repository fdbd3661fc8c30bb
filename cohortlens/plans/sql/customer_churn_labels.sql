-- Every label of every known customer, dated or not.
SELECT cliente_id, CASE WHEN regexp_full_match(churn, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(churn AS DOUBLE) END AS label
FROM churn_target WHERE cliente_id IS NOT NULL
