SELECT 'contacts' AS check_name, count(*) AS qty FROM collection_attempts
UNION ALL SELECT 'mart_rows', count(*) FROM collection_mart
UNION ALL SELECT 'customers_contacted', count(DISTINCT customer_id) FROM collection_mart
UNION ALL SELECT 'contracts_contacted', count(DISTINCT contract_id) FROM collection_mart
UNION ALL SELECT 'reached', count(*) FROM collection_mart WHERE contact_status = 'REALIZADO'
UNION ALL SELECT 'unreached', count(*) FROM collection_mart WHERE contact_status = 'SEM_CONTATO'
UNION ALL SELECT 'settlements', count(*) FROM first_settlements
UNION ALL SELECT 'settlements_kept', count(*) FROM first_settlements WHERE status = 'CUMPRIDO'
UNION ALL SELECT 'settlements_broken', count(*) FROM first_settlements WHERE status = 'QUEBRADO'
UNION ALL SELECT 'settlement_payments', coalesce(sum(payments), 0)::BIGINT FROM first_settlements
UNION ALL SELECT 'customers_recovered', count(*) FROM customer_collections WHERE recovered > 0
UNION ALL SELECT 'view_rows', count(*) FROM silver_customers
