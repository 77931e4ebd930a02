SELECT 'requests' AS check_name, count(*) AS qty FROM transfer_decisions
UNION ALL SELECT 'mart_rows', count(*) FROM transfer_mart
UNION ALL SELECT 'ported_contracts', count(*) FROM transfer_mart WHERE ported_no IS NOT NULL
UNION ALL SELECT 'paid', count(*) FROM transfer_decisions WHERE status = 'PAGA'
UNION ALL SELECT 'lost_on_rate', count(*) FROM transfer_decisions WHERE status = 'PERDIDA_TAXA'
UNION ALL SELECT 'retained', count(*) FROM transfer_decisions WHERE status = 'RETIDA_BANCO_ORIGEM'
UNION ALL SELECT 'refused_for_risk', count(*) FROM transfer_decisions WHERE status = 'REPROVADA_RISCO'
UNION ALL SELECT 'customers_requesting', count(DISTINCT customer_id) FROM transfer_decisions
UNION ALL SELECT 'customers_paid', count(DISTINCT customer_id) FROM transfer_decisions WHERE status = 'PAGA'
UNION ALL SELECT 'with_cash_out', count(*) FROM transfer_decisions WHERE cash_released > 0
UNION ALL SELECT 'unknown_bank', count(*) FROM transfer_decisions
    WHERE (bank_code IN (SELECT code FROM bank_catalog WHERE kind = 'BANK')) IS NOT TRUE
