SELECT DISTINCT tipo_dispositivo FROM clientes ORDER BY tipo_dispositivo NULLS LAST
