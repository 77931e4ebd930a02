SELECT 'raw_proposals' AS check_name, count(*) AS qty FROM loan_proposals
UNION ALL SELECT 'raw_contracts', count(*) FROM loan_contracts
UNION ALL SELECT 'raw_instalments', count(*) FROM loan_instalments
UNION ALL SELECT 'raw_payments', count(*) FROM instalment_payments
UNION ALL SELECT 'payments', count(*) FROM instalment_payments
UNION ALL SELECT 'proposals', count(*) FROM silver_proposals
UNION ALL SELECT 'proposals_customer_orphan', count(*) FROM silver_proposals WHERE customer_orphan
UNION ALL SELECT 'proposals_score_missing', count(*) FROM silver_proposals WHERE score_missing
UNION ALL SELECT 'proposals_future', count(*) FROM silver_proposals WHERE is_future
UNION ALL SELECT 'contracts', count(*) FROM silver_contracts
UNION ALL SELECT 'contracts_customer_orphan', count(*) FROM silver_contracts WHERE customer_orphan
UNION ALL SELECT 'contracts_proposal_orphan', count(*) FROM silver_contracts WHERE proposal_orphan
UNION ALL SELECT 'contracts_balance_negative', count(*) FROM silver_contracts WHERE balance_negative
UNION ALL SELECT 'contracts_dates_inconsistent', count(*) FROM silver_contracts WHERE dates_inconsistent
UNION ALL SELECT 'customers_with_contract', count(DISTINCT customer_id) FROM silver_contracts WHERE NOT customer_orphan
UNION ALL SELECT 'customers_with_npl', count(DISTINCT customer_id) FROM silver_contracts
    WHERE dpd_bucket = 'NPL_90_PLUS'
UNION ALL SELECT 'instalments', count(*) FROM silver_instalments
UNION ALL SELECT 'instalments_contract_orphan', count(*) FROM silver_instalments WHERE contract_orphan
UNION ALL SELECT 'instalments_overpaid', count(*) FROM silver_instalments WHERE is_overpaid
