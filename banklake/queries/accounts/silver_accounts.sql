WITH judged AS (
    SELECT *, TRY_CAST(balance::VARCHAR AS DECIMAL(18, 2)) AS rounded,
        CASE WHEN balance IS NULL THEN 'MISSING' WHEN balance > 250000 OR rounded IS NULL THEN 'OUTLIER' END AS defect
    FROM holdings WHERE kind = 'ACCOUNT'
)
SELECT holding_id AS account_id, customer_id, upper(trim(product, ' ')) AS product, upper(trim(status, ' ')) AS status,
    upper(trim(channel, ' ')) AS channel, opened_on, closed_on, CASE WHEN defect IS NULL THEN rounded END AS balance,
    defect AS balance_defect, (closed_on < opened_on) IS TRUE AS dates_inconsistent,
    customer_id NOT IN (SELECT customer_id FROM silver_customers) AS customer_orphan
FROM judged
