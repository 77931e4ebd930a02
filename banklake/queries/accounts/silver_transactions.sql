SELECT * EXCLUDE (ingested_at),
    (account_id IN (SELECT holding_id FROM holdings WHERE kind = 'ACCOUNT')) IS NOT TRUE AS account_orphan,
    (customer_id IN (SELECT customer_id FROM silver_customers)) IS NOT TRUE AS customer_orphan
FROM latest_transactions
