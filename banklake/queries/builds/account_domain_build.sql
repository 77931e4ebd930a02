SELECT 'raw_accounts' AS check_name, count(*) AS qty FROM holdings WHERE kind = 'ACCOUNT'
UNION ALL SELECT 'raw_transactions', count(*) FROM account_transactions
UNION ALL SELECT 'accounts', count(*) FROM silver_accounts
UNION ALL SELECT 'accounts_orphan', count(*) FROM silver_accounts WHERE customer_orphan
UNION ALL SELECT 'balance_missing', count(*) FROM silver_accounts WHERE balance_defect = 'MISSING'
UNION ALL SELECT 'balance_outlier', count(*) FROM silver_accounts WHERE balance_defect = 'OUTLIER'
UNION ALL SELECT 'customers_with_account', count(DISTINCT customer_id) FROM silver_accounts WHERE NOT customer_orphan
UNION ALL SELECT 'transactions', count(*) FROM silver_transactions
UNION ALL SELECT 'transactions_account_orphan', count(*) FROM silver_transactions WHERE account_orphan
UNION ALL SELECT 'transactions_customer_orphan', count(*) FROM silver_transactions WHERE customer_orphan
UNION ALL SELECT 'transactions_future', count(*) FROM silver_transactions WHERE is_future
UNION ALL SELECT 'transactions_valid', count(*) FROM silver_transactions WHERE is_valid
UNION ALL SELECT 'amount_missing', count(*) FROM silver_transactions WHERE amount_defect = 'MISSING'
UNION ALL SELECT 'amount_negative', count(*) FROM silver_transactions WHERE amount_defect = 'NEGATIVE'
UNION ALL SELECT 'customers_with_transaction', count(DISTINCT customer_id) FROM silver_transactions WHERE is_valid
