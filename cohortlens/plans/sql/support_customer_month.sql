SELECT cliente_id, CAST(date_trunc('month', fecha_hora AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS n_contacts,
       CAST(count(*) FILTER (WHERE resuelto = 'no') AS BIGINT) AS n_unresolved,
       CAST(count(*) FILTER (WHERE motivo = 'baja') AS BIGINT) AS n_cancel_intent,
       CAST(coalesce(sum(duracion_seg), 0) AS BIGINT) AS total_seconds
FROM soporte WHERE cliente_id IS NOT NULL
GROUP BY 1, 2
