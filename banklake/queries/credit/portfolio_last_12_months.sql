WITH sums AS (
    SELECT month, product, segment, channel, count(*) AS contracts, coalesce(sum(amount), 0) AS contracted,
        coalesce(sum(balance), 0) AS loan_balance, coalesce(sum(balance) FILTER (days_past_due > 0), 0) AS late_balance,
        round(avg(rate)::DECIMAL(28, 12), 4) AS avg_rate
    FROM silver_contracts JOIN customer_profile USING (customer_id)
    WHERE year(signed_on) = 2026 AND NOT dates_inconsistent GROUP BY ALL
)
SELECT *, round((late_balance / nullif(loan_balance, 0))::DECIMAL(28, 12), 4) AS delinquency_rate FROM sums
