SELECT transaction_id, account_id, customer_id, occurred_at, ingested_at, status, amount, is_valid
    FROM latest_transactions
