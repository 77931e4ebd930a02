WITH judged AS (
    SELECT *, CASE WHEN credit_limit IS NULL THEN 'MISSING' WHEN isnan(credit_limit)
        OR credit_limit > 250000 THEN 'OUTLIER'
                   WHEN credit_limit <= 0 THEN 'NOT_POSITIVE' END AS limit_defect
    FROM holdings WHERE kind = 'CARD'
)
SELECT holding_id AS card_id, customer_id, upper(trim(product, ' ')) AS product, upper(trim(status, ' ')) AS status,
    upper(trim(channel, ' ')) AS channel, opened_on, closed_on,
    CASE WHEN limit_defect IS NULL THEN credit_limit::VARCHAR::DECIMAL(18, 2) END AS credit_limit, limit_defect,
    (closed_on < activated_on) IS TRUE AS dates_inconsistent,
    customer_id NOT IN (SELECT customer_id FROM silver_customers) AS customer_orphan
FROM judged
