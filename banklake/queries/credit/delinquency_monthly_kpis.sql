SELECT due_month, status, count(*) AS instalments, sum(amount) AS amount_due, sum(paid) AS amount_paid,
    round(avg(days_past_due)::DECIMAL(28, 8), 2) AS avg_days_past_due,
    coalesce(sum(amount) FILTER (days_past_due > 0), 0) AS late_amount
FROM silver_instalments WHERE NOT contract_orphan GROUP BY ALL
