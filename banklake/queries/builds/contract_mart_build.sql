SELECT 'mart_rows' AS check_name, count(*) AS qty FROM loan_contracts
UNION ALL SELECT 'distinct_contracts', count(DISTINCT contract_id) FROM loan_contracts
UNION ALL SELECT 'distinct_customers', count(DISTINCT customer_id) FROM loan_contracts
UNION ALL SELECT 'no_customer', count(*) FROM loan_contracts WHERE customer_id IS NULL
UNION ALL SELECT 'no_product', count(*) FROM loan_contracts WHERE product IS NULL
UNION ALL SELECT 'renewal_eligible', count(*) FROM contract_indicators WHERE renewal_eligible
UNION ALL SELECT 'renewals', count(*) FROM contract_indicators WHERE is_renewal
UNION ALL SELECT 'delinquent', count(*) FROM contract_indicators WHERE is_delinquent
UNION ALL SELECT 'npl', count(*) FROM contract_indicators WHERE is_npl
UNION ALL SELECT 'dates_inconsistent', count(*) FROM silver_contracts WHERE dates_inconsistent
UNION ALL SELECT 'balance_negative', count(*) FROM silver_contracts WHERE balance_negative
