SELECT error_no, event_no, session_id, s.customer_id, s.channel, s.journey, device, app_version, occurred_at, month,
    error_type, severity, event_log[entry_no].is_resolved AS is_resolved
FROM digital_event_mart JOIN digital_sessions s USING (session_id) WHERE event_name = 'ERRO_APP'
