WITH member_months AS (
    SELECT customer_id, strftime(registered_on, '%Y-%m') AS cohort, upper(trim(acquisition_channel, ' ')) AS channel,
        unnest(range(date_diff('month', registered_on, DATE '2026-12-31') + 1)) AS months_since,
        date_trunc('month', registered_on) AS first_month
    FROM silver_customers JOIN bank_customers USING (customer_id) WHERE year(registered_on) BETWEEN 2020 AND 2026
), movements AS (
    SELECT customer_id, month, sum(transacted) AS transacted, sum(purchased) AS purchased FROM (
        SELECT customer_id, month, amount AS transacted, 0 AS purchased FROM silver_transactions WHERE is_valid
        UNION ALL SELECT customer_id, month, 0, amount FROM silver_card_purchases WHERE is_valid
    ) GROUP BY ALL
), activity AS (
    SELECT cohort, channel, months_since, transacted, purchased, month IS NOT NULL AS is_active,
        lag(month IS NOT NULL) OVER (PARTITION BY c.customer_id ORDER BY months_since) AS was_active
    FROM member_months c LEFT JOIN movements m
        ON m.customer_id = c.customer_id AND month = strftime(first_month + to_months(months_since::INTEGER), '%Y-%m')
)
SELECT cohort, channel AS acquisition_channel, months_since, count(*) AS customers,
    count(*) FILTER (is_active) AS active_customers, count(*) FILTER (is_active AND was_active) AS retained_customers,
    coalesce(sum(transacted), 0) AS transacted, coalesce(sum(purchased), 0) AS purchased,
    round(avg(is_active::INTEGER)::DECIMAL(28, 12), 4) AS active_rate
FROM activity GROUP BY ALL
