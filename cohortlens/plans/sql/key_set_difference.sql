SELECT
  (SELECT count(*) FROM (SELECT cliente_id FROM churn_target EXCEPT SELECT cliente_id FROM clientes) a) AS only_in_panel,
  (SELECT count(*) FROM (SELECT cliente_id FROM clientes EXCEPT SELECT cliente_id FROM churn_target) b) AS only_in_clientes
