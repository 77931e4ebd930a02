WITH book AS (
    SELECT *, month[:4]::INTEGER * 12 + month[6:]::INTEGER AS month_no FROM loan_book_history
), defaults AS (
    FROM book WHERE dpd_bucket = 'NPL_90_PLUS'
), observations AS (
    SELECT product, dpd_bucket, (EXISTS (
        FROM defaults d WHERE d.contract_id = b.contract_id AND d.month_no - b.month_no BETWEEN 1 AND 12
    ))::INTEGER AS defaulted
    FROM book b WHERE month <= '2025-12'
), first_defaults AS (
    SELECT d.product, d.outstanding::DOUBLE AS owed, coalesce(later.outstanding, 0)::DOUBLE AS still_owed
    FROM (FROM defaults QUALIFY month = min(month) OVER (PARTITION BY contract_id)) d
    LEFT JOIN book later ON later.contract_id = d.contract_id AND later.month_no = d.month_no + 12
    WHERE d.month <= '2025-12'
), rated AS (
    SELECT contract_id, product, dpd_bucket, outstanding AS exposure,
        if(dpd_bucket = 'NPL_90_PLUS', 1, coalesce(
            (SELECT avg(defaulted) FROM observations o
                WHERE o.dpd_bucket = b.dpd_bucket AND o.product IS NOT DISTINCT FROM b.product),
            (SELECT avg(defaulted) FROM observations o WHERE o.dpd_bucket = b.dpd_bucket)
        )) AS default_probability,
        coalesce(
            (SELECT sum(still_owed) / sum(owed) FROM first_defaults f WHERE f.product IS NOT DISTINCT FROM b.product),
            (SELECT sum(still_owed) / sum(owed) FROM first_defaults)
        ) AS loss_given_default
    FROM book b WHERE month = '2026-12'
)
SELECT *, exposure * default_probability * loss_given_default AS expected_loss FROM rated
