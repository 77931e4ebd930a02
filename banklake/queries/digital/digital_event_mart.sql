WITH events AS (
    SELECT *, list_position(['LOGIN', 'INICIO_JORNADA', 'VISUALIZOU_OFERTA', 'SIMULOU_PRODUTO', 'ENVIOU_DADOS',
        'CONCLUIU_JORNADA', 'ABANDONOU_JORNADA', 'ERRO_APP'], e.name) AS event_order
    FROM (SELECT *, unnest(event_log) AS e, generate_subscripts(event_log, 1) AS entry_no FROM digital_sessions)
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY session_id, event_order NULLS LAST, e.occurred_at NULLS LAST,
        entry_no) AS event_no FROM events
)
SELECT event_no, session_id, entry_no::INTEGER AS entry_no, customer_id, segment, channel, journey,
    started_at + to_seconds(duration_seconds) AS session_end, e.name AS event_name, event_order, e.occurred_at,
    strftime(e.occurred_at, '%Y-%m') AS month,
    if(event_order = 8, row_number() OVER (PARTITION BY event_order ORDER BY event_no), NULL) AS error_no, e.error_type,
    e.severity
FROM numbered LEFT JOIN customer_profile USING (customer_id)
