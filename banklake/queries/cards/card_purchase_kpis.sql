SELECT month, category, channel, count(*) AS purchases, count(*) FILTER (is_valid) AS valid_purchases,
    coalesce(sum(amount) FILTER (is_valid), 0) AS purchased,
    round((avg(amount) FILTER (is_valid))::DECIMAL(28, 8), 2) AS avg_ticket
FROM latest_purchases GROUP BY ALL
