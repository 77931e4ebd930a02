SELECT occurred_at::DATE AS purchase_date, channel, count(*) AS purchases, sum(amount) AS purchased
FROM latest_purchases WHERE is_valid GROUP BY ALL
