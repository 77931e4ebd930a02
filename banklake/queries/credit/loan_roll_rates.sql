WITH moves AS (
    SELECT b.product, b.dpd_bucket, coalesce(later.dpd_bucket, 'QUITADO') AS to_bucket, count(*) AS loan_months,
        sum(b.outstanding) AS outstanding
    FROM loan_book_history b LEFT JOIN loan_book_history later ON later.contract_id = b.contract_id
        AND later.month = strftime((b.month || '-01')::DATE + INTERVAL 1 MONTH, '%Y-%m')
    WHERE b.month < '2026-12' GROUP BY ALL
)
SELECT *, round((outstanding / sum(outstanding) OVER (PARTITION BY product, dpd_bucket))::DECIMAL(28, 12), 4)
    AS roll_rate
FROM moves
