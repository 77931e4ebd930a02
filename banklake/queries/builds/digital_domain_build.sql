SELECT 'sessions' AS check_name, count(*) AS qty FROM digital_sessions
UNION ALL SELECT 'completed', count(*) FROM digital_sessions WHERE status = 'CONCLUIDA'
UNION ALL SELECT 'abandoned', count(*) FROM digital_sessions WHERE status = 'ABANDONADA'
UNION ALL SELECT 'failed', count(*) FROM digital_sessions WHERE status = 'ERRO'
UNION ALL SELECT 'customers_with_session', count(DISTINCT customer_id) FROM digital_sessions
UNION ALL SELECT 'events', count(*) FROM digital_event_mart
UNION ALL SELECT 'app_errors', count(*) FROM digital_event_mart WHERE event_name = 'ERRO_APP'
UNION ALL SELECT 'events_without_session', count(*)
    FROM digital_event_mart ANTI JOIN digital_sessions USING (session_id)
UNION ALL SELECT 'mart_rows', count(*) FROM digital_event_mart
UNION ALL SELECT 'view_rows', count(*) FROM silver_customers
