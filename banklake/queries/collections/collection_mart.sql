SELECT contract_id, attempt_no, a.customer_id, days_past_due, overdue_amount,
    strftime(contact.contacted_on, '%Y-%m') AS month,
    contact.channel, contact.approach,
    ['REALIZADO', 'SEM_CONTATO', 'FALHA_CANAL',
    'CANCELADO'][4 - len([x FOR x IN [0.74, 0.88, 0.96] IF contact.outcome_factor < x])] AS contact_status,
    ['PROMESSA_PAGAMENTO', 'ACORDO_NEGOCIADO', 'CLIENTE_SEM_INTERESSE', 'SEM_RESPOSTA', 'CONTATO_INVALIDO',
    'RETORNAR_DEPOIS',
     'FALHA_OPERACIONAL'][7 - len([x FOR x IN [0.18, 0.31, 0.48, 0.64, 0.78,
     0.90] IF contact.outcome_factor < x])] AS outcome,
    outcome IN ('PROMESSA_PAGAMENTO', 'ACORDO_NEGOCIADO') AS is_negotiation,
    CASE WHEN is_npl OR days_past_due > 89 THEN 'COBRANCA_NPL' WHEN days_past_due < 1 THEN 'PREVENTIVA'
         WHEN days_past_due < 31 THEN 'COBRANCA_1_30' WHEN days_past_due < 60 THEN 'COBRANCA_31_60'
         ELSE 'COBRANCA_61_90' END AS portfolio,
    coalesce(s.status, 'SEM_ACORDO') AS settlement_status, coalesce(s.amount, 0) AS settled_amount,
    coalesce(s.recovered, 0) AS recovered
FROM collection_attempts a JOIN contract_mart USING (contract_id) JOIN contract_indicators USING (contract_id)
LEFT JOIN first_settlements s USING (contract_id, attempt_no)
