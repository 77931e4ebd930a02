SELECT customer_id,
    CASE WHEN early_churn THEN 'RETENCAO'
         WHEN credit_score > 649 AND least(active_cards, contracts) = 0 THEN if(active_cards = 0, 'OFERTA_CARTAO',
         'OFERTA_CREDITO')
         WHEN contracts > 0 AND paid_transfers < 1 THEN 'OFERTA_PORTABILIDADE' WHEN conversions > 0 THEN 'CROSS_SELL'
         ELSE if(segment IN ('ALTA_RENDA', 'INVESTIDOR'), 'INVESTIMENTOS', 'NUTRICAO') END AS next_action,
    is_active OR crm_cluster IN ('CONVERTIDO', 'RESPONSIVO', 'INTERESSADO')
        OR (activity_cluster IN ('ALTA_ATIVIDADE', 'ATIVIDADE_MEDIA')) IS TRUE AS in_digital_audience,
    if(in_digital_audience, MAP {'OFERTA_CREDITO': 'SIMULACAO_CREDITO', 'OFERTA_CARTAO': 'SOLICITACAO_CARTAO',
        'OFERTA_PORTABILIDADE': 'PORTABILIDADE', 'RETENCAO': 'ATENDIMENTO_RETENCAO'}[next_action], NULL) AS journey
FROM customer_360
