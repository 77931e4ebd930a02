WITH visits AS (
    SELECT customer_id, count(*) AS sessions, count(*) FILTER (status = 'CONCLUIDA') AS completed_sessions,
        count(*) FILTER (status = 'ABANDONADA') AS abandoned_sessions,
        count(*) FILTER (status = 'ERRO') AS failed_sessions,
        count(*) FILTER (channel = 'APP') AS app_sessions, count(*) FILTER (channel = 'WEB') AS web_sessions,
        coalesce(round(avg(duration_seconds)::DECIMAL(28, 8), 2), 0) AS avg_seconds,
        count(DISTINCT date_trunc('month', started_at)) AS session_months,
        min(DATE '2026-12-31' - started_at::DATE)::INTEGER AS days_since_session
    FROM digital_sessions GROUP BY ALL
), events AS (
    SELECT customer_id, count(*) AS n, count(error_no) AS errors, count(error_no) FILTER (severity = 'ALTA') AS severe
    FROM digital_event_mart GROUP BY ALL
)
SELECT visits.*, coalesce(n, 0) AS event_count, coalesce(errors, 0) AS app_errors, coalesce(severe, 0) AS severe_errors,
    CASE WHEN completed_sessions > 2 AND failed_sessions < 1 THEN 'DIGITAL_ENGAJADO'
        WHEN abandoned_sessions > 1 THEN 'ABANDONO_RECORRENTE'
         ELSE if(failed_sessions > 1, 'FRICCAO_DIGITAL', 'DIGITAL_MODERADO') END AS digital_cluster
FROM visits LEFT JOIN events USING (customer_id)
