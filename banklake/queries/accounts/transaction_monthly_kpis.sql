SELECT month, tx_type, channel, category, count(*) AS transactions, count(*) FILTER (is_valid) AS valid_transactions,
    coalesce(sum(amount) FILTER (is_valid), 0) AS transacted,
    round((avg(amount) FILTER (is_valid))::DECIMAL(28, 8), 2) AS avg_ticket,
    count(*) FILTER (status = 'CANCELADA') AS cancelled, count(*) FILTER (status = 'NEGADA') AS denied,
    count(*) FILTER (is_future OR amount_defect <> 'OUTLIER') AS inconsistent
FROM latest_transactions GROUP BY ALL
