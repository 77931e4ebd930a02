WITH sums AS (
    SELECT month, product, channel, count(*) AS contracts, sum(amount) AS contracted, sum(released_amount) AS released,
        round(avg(rate)::DECIMAL(28, 12), 4) AS avg_rate, coalesce(sum(balance), 0) AS loan_balance,
        coalesce(sum(balance) FILTER (days_past_due > 90 OR days_past_due < 0 OR days_past_due IS NULL),
        0) AS npl_balance
    FROM silver_contracts WHERE NOT (customer_orphan OR dates_inconsistent) GROUP BY ALL
)
SELECT *, round((npl_balance / nullif(loan_balance, 0))::DECIMAL(28, 12), 4) AS npl_share FROM sums
