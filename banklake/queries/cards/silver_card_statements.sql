WITH rounded AS (
    SELECT *, TRY_CAST(billed::VARCHAR AS DECIMAL(18, 2))::DECIMAL(30, 2) AS b,
        TRY_CAST(paid::VARCHAR AS DECIMAL(18, 2))::DECIMAL(30, 2) AS p,
        TRY_CAST(minimum_due::VARCHAR AS DECIMAL(18, 2))::DECIMAL(30, 2) AS m
    FROM card_statements
)
SELECT statement_id, card_id, customer_id, strftime(billing_month, '%Y-%m') AS month,
    upper(trim(status, ' ')) AS status,
    days_past_due, CASE WHEN b >= 0 AND b <= 250000 THEN b END AS billed, p AS paid, m AS minimum_due,
    b IS NULL AS billed_missing, (p * 100 > b * 115) IS TRUE AS is_overpaid, (m <= p AND p < b) IS TRUE AS is_revolving,
    (p BETWEEN m - 5 AND m + 5 OR (p >= m AND p * 10 <= m * 12)) IS TRUE AS is_minimum_payment,
    (due_on IS NOT NULL AND paid_on < closed_on) IS TRUE AS dates_inconsistent,
    card_id NOT IN (SELECT card_id FROM silver_cards) AS card_orphan,
    customer_id NOT IN (SELECT customer_id FROM silver_customers) AS customer_orphan
FROM rounded
