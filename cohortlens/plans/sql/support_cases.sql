WITH s AS (
  SELECT *, count(*) FILTER (WHERE resuelto = 'si') OVER (PARTITION BY cliente_id, motivo ORDER BY fecha_hora, interaccion_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS nr
  FROM soporte WHERE cliente_id IS NOT NULL
),
c AS (
  SELECT cliente_id, motivo, min_by(interaccion_id, (fecha_hora, interaccion_id)) AS case_id, min(fecha_hora) AS opened_at, max(fecha_hora) AS last_contact_at,
         count(*) AS n_contacts, coalesce(bool_or(resuelto = 'si'), false) AS solved
  FROM s GROUP BY cliente_id, motivo, nr
),
x AS (SELECT cliente_id, min(month) AS month FROM ({{dated_labels}}) WHERE label = 1 GROUP BY cliente_id)
SELECT c.case_id, c.cliente_id, c.motivo, c.opened_at, c.last_contact_at, c.n_contacts, c.solved,
       NOT c.solved AND coalesce(x.month >= date_trunc('month', c.last_contact_at AT TIME ZONE 'UTC'), false) AS left_open
FROM c LEFT JOIN x ON x.cliente_id = c.cliente_id
