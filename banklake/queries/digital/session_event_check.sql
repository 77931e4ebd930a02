WITH steps AS (
    SELECT session_id, app_version, journey, status, event_log,
        unnest(['LOGIN', 'INICIO_JORNADA', 'VISUALIZOU_OFERTA', 'SIMULOU_PRODUTO', 'ENVIOU_DADOS',
            'CONCLUIU_JORNADA', 'ABANDONOU_JORNADA', 'ERRO_APP']) AS event_name
    FROM digital_sessions
), judged AS (
    SELECT *, coalesce(len([e FOR e IN event_log IF e.name = event_name]), 0) AS logged,
        event_name IN ('LOGIN', 'INICIO_JORNADA', CASE status WHEN 'CONCLUIDA' THEN 'CONCLUIU_JORNADA'
            WHEN 'ABANDONADA' THEN 'ABANDONOU_JORNADA' WHEN 'ERRO' THEN 'ERRO_APP' ELSE '' END) AS must,
        (journey IN ('SIMULACAO_CREDITO', 'SOLICITACAO_CARTAO', 'PORTABILIDADE', 'CONTRATACAO_CREDITO')
            AND (event_name IN ('VISUALIZOU_OFERTA', 'SIMULOU_PRODUTO')
                OR (event_name = 'ENVIOU_DADOS' AND status IN ('CONCLUIDA', 'ABANDONADA')))) IS TRUE AS may
    FROM steps
)
SELECT session_id, app_version, event_name, logged,
    CASE WHEN logged = 0 THEN 'MISSING' WHEN must OR may THEN 'REPEATED' ELSE 'UNEXPECTED' END AS finding
FROM judged WHERE logged NOT BETWEEN must::INTEGER AND (must OR may)::INTEGER
