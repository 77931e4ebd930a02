WITH days AS (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS d)
SELECT d AS calendar_date, year(d)::INTEGER AS year, month(d)::INTEGER AS month_no, day(d)::INTEGER AS day_no,
    strftime(d, '%Y-%m') AS month, dayofweek(d)::INTEGER AS weekday, isodow(d) > 5 AS is_weekend,
    make_date(year(d), month(d), 1) AS month_start, last_day(d) AS month_end,
    count(transaction_id) AS valid_transactions, coalesce(sum(amount), 0) AS transacted
FROM days LEFT JOIN latest_transactions ON is_valid AND occurred_at::DATE = d
GROUP BY d
