SELECT rows_before, rows_after, CASE WHEN rows_before > 0 THEN round_even(rows_after * 100.0 / rows_before, 2) END AS pct_kept
FROM (SELECT (SELECT count(*) FROM clientes) AS rows_before, (SELECT count(*) FROM (SELECT DISTINCT * FROM clientes) d) AS rows_after) s
