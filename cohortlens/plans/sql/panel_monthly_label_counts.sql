SELECT CAST(fecha AS DATE) AS month,
       count(*) AS n_rows,
       count(label) AS n_labelled,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_churn
FROM (
  SELECT fecha, CASE WHEN regexp_full_match(churn, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(churn AS DOUBLE) END AS label
  FROM churn_target WHERE fecha IS NOT NULL
) p
GROUP BY 1
ORDER BY 1
