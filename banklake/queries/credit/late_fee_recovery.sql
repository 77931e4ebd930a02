WITH late AS (
    SELECT due_month, paid_on, round(amount * 0.02, 2) AS fee,
        CASE WHEN paid >= amount + fee THEN fee WHEN paid > amount THEN paid - amount ELSE 0 END AS collected
    FROM silver_instalments WHERE days_past_due >= 1 AND amount > 0
)
SELECT due_month, count(*) AS late_instalments, sum(fee) AS fees_due, sum(collected) AS fees_collected,
    sum(if(paid_on IS NULL, 0, fee - collected)) AS fees_forgone, fees_due - fees_collected - fees_forgone AS fees_open
FROM late GROUP BY 1
