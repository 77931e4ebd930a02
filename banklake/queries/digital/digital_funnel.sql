WITH sums AS (
    SELECT strftime(started_at, '%Y-%m') AS month, s.channel, s.journey, device, count(DISTINCT session_id) AS sessions,
        count(DISTINCT s.customer_id) AS customers, count(*) FILTER (event_order = 1) AS logins,
        count(*) FILTER (event_order = 2) AS starts,
        count(*) FILTER (event_order = 3) AS offer_views, count(*) FILTER (event_order = 4) AS simulations,
        count(*) FILTER (event_order = 5) AS submissions, count(*) FILTER (event_order = 6) AS completions,
        count(*) FILTER (event_order = 7) AS abandonments, count(*) FILTER (event_order = 8) AS errors
    FROM digital_sessions s LEFT JOIN digital_event_mart USING (session_id) GROUP BY 1, 2, 3, 4
)
SELECT *, round((completions / sessions)::DECIMAL(28, 12), 4) AS completion_rate,
    round((abandonments / sessions)::DECIMAL(28, 12), 4) AS abandonment_rate,
    round((errors / sessions)::DECIMAL(28, 12), 4) AS error_rate
FROM sums
