WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY purchase_id) AS deliveries,
        CASE WHEN amount IS NULL THEN 'MISSING' WHEN isnan(amount) OR amount > 100000 THEN 'OUTLIER'
             WHEN amount < 0 THEN 'NEGATIVE' END AS amount_defect
    FROM card_purchases
    WHERE purchase_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY ingested_at DESC, source_file DESC) = 1
)
SELECT purchase_id, deliveries, card_id, customer_id, occurred_at, strftime(occurred_at, '%Y-%m') AS month,
    upper(trim(category, ' ')) AS category, upper(trim(channel, ' ')) AS channel, upper(trim(status, ' ')) AS status,
    instalments, CASE WHEN amount_defect IS NULL THEN amount::VARCHAR::DECIMAL(18, 2) END AS amount, amount_defect,
    (year(occurred_at) >= 2027) IS TRUE AS is_future,
    (upper(trim(status, ' ')) = 'APROVADA' AND amount_defect IS NULL AND amount > 0 AND year(occurred_at) < 2027)
        IS TRUE AS is_valid
FROM latest
