WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id) AS deliveries,
        CASE WHEN amount IS NULL THEN 'MISSING' WHEN isnan(amount) OR amount > 200000 THEN 'OUTLIER'
             WHEN amount < 0 THEN 'NEGATIVE' END AS amount_defect
    FROM account_transactions
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC, source_file DESC) = 1
)
SELECT transaction_id, deliveries, account_id, customer_id, occurred_at, strftime(occurred_at, '%Y-%m') AS month,
    upper(trim(tx_type, ' ')) AS tx_type, upper(trim(channel, ' ')) AS channel, upper(trim(category, ' ')) AS category,
    upper(trim(status, ' ')) AS status, description,
    CASE WHEN amount_defect IS NULL THEN amount::VARCHAR::DECIMAL(18, 2) END AS amount, amount_defect,
    (year(occurred_at) >= 2027) IS TRUE AS is_future,
    (upper(trim(status, ' ')) = 'EFETIVADA' AND amount_defect IS NULL AND amount > 0 AND year(occurred_at) < 2027)
        IS TRUE AS is_valid,
    ingested_at
FROM latest
