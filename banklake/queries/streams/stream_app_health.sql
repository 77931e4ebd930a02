WITH errors AS (SELECT *, coalesce([e FOR e IN event_log IF e.name = 'ERRO_APP'], []) AS errors FROM digital_sessions)
SELECT started_at::DATE AS session_date, channel, app_version, count(*) AS sessions,
    count(*) FILTER (status = 'CONCLUIDA') AS completed,
    count(*) FILTER (status = 'ABANDONADA') AS abandoned, count(*) FILTER (status = 'ERRO') AS failed,
    round((failed / sessions)::DECIMAL(28, 12), 4) AS failure_rate, sum(len(errors))::BIGINT AS app_errors,
    sum(len([e FOR e IN errors IF e.severity = 'ALTA']))::BIGINT AS severe_errors,
    sum(len([e FOR e IN errors IF e.is_resolved]))::BIGINT AS resolved_errors
FROM errors GROUP BY 1, 2, 3
