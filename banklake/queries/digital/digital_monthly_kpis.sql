SELECT strftime(started_at, '%Y-%m') AS month, channel, journey, device, count(*) AS sessions,
    count(DISTINCT customer_id) AS customers,
    count(*) FILTER (status = 'CONCLUIDA') AS completed, count(*) FILTER (status = 'ABANDONADA') AS abandoned,
    count(*) FILTER (status = 'ERRO') AS failed, round((completed / sessions)::DECIMAL(28, 12), 4) AS completion_rate,
    round((abandoned / sessions)::DECIMAL(28, 12), 4) AS abandonment_rate,
    round((failed / sessions)::DECIMAL(28, 12), 4) AS failure_rate,
    round(avg(duration_seconds)::DECIMAL(28, 8), 2) AS avg_seconds
FROM digital_sessions GROUP BY 1, 2, 3, 4
