WITH contacts AS (
  SELECT s.interaccion_id, s.nota, r.ever_churn = 1 AS gone FROM soporte s JOIN ({{customer_churn_rollup}}) r ON r.cliente_id = s.cliente_id
  WHERE s.nota IS NOT NULL AND r.ever_churn IN (0, 1)
),
words AS (SELECT DISTINCT interaccion_id, gone, lower(word) AS word FROM (SELECT interaccion_id, gone, unnest(regexp_extract_all(nota, '[\p{L}\p{M}]+')) AS word FROM contacts)),
n AS (SELECT count(*) FILTER (WHERE gone) * 1.0 AS g, count(*) FILTER (WHERE NOT gone) * 1.0 AS s FROM contacts),
t AS (SELECT word, count(*) FILTER (WHERE gone) AS a, count(*) FILTER (WHERE NOT gone) AS b FROM words GROUP BY word),
cells AS (
  SELECT word, unnest([a, b, g - a, s - b]) AS seen, unnest([(a + b) * g, (a + b) * s, (g + s - a - b) * g, (g + s - a - b) * s]) / (g + s) AS expected FROM t, n
),
x AS (SELECT word, CASE WHEN min(expected) > 0 THEN sum(greatest(abs(seen - expected) - 0.5, 0) ** 2 / expected) ELSE 0 END AS chi2 FROM cells GROUP BY word)
SELECT t.word, CAST(a AS BIGINT) AS n_churn, CAST(b AS BIGINT) AS n_stay, 100 * a / nullif(g, 0) AS pct_churn, 100 * b / nullif(s, 0) AS pct_stay, chi2
FROM t JOIN x ON x.word = t.word CROSS JOIN n ORDER BY chi2 DESC, t.word
