SELECT customer_id, full_name, v.segment, rating, state, region, v.income, contracts, loan_balance, npl_balance,
    recovered,
    next_action, churn_score, churn_band, retention_action,
    if(credit_risk OR collection_risk OR churn_critical, 'ALTO_RISCO',
    if(card_risk OR churn_risk, 'RISCO_MEDIO', 'RISCO_BAIXO')) AS risk_class,
    ['CLIENTE_RESPONSIVO', 'CLIENTE_COM_PORTABILIDADE', 'MULTIPRODUTO', 'TRANSACIONAL',
    'BAIXO_RELACIONAMENTO'][list_position(
        [conversions > 0, paid_transfers > 0, least(contracts, active_cards) > 0, valid_transactions > 0, true],
        true)] AS profile
FROM customer_360 v JOIN silver_customers USING (customer_id) JOIN next_best_action USING (customer_id) JOIN churn_mart
    USING (customer_id)
