SELECT customer_id,
    CASE WHEN days_since_transaction <= 60 THEN 0 WHEN days_since_transaction <= 90 THEN 6
        WHEN days_since_transaction <= 120 THEN 12
         WHEN days_since_transaction <= 180 THEN 18 WHEN days_since_transaction > 180 THEN 25
         ELSE 15 END AS transaction_points,
    CASE WHEN days_since_login <= 45 THEN 0 WHEN days_since_login <= 90 THEN 6 WHEN days_since_login <= 180 THEN 12
         WHEN days_since_login > 180 THEN 18 ELSE 10 END AS login_points,
    if(cancelled_cards > 0, 10, if(card_cluster = 'SEM_CARTAO_ATIVO', 6, if(card_risk, 7, 0))) AS card_points,
    greatest(if(credit_risk, 12, 0), if(worst_dpd > 59, 9, 0), if(worst_dpd > 0, 5, 0)) AS credit_points,
    greatest(if(collection_risk, 15, 0), if(contacts > 0, 6, 0)) AS collection_points,
    greatest(if(digital_cluster IN ('FRICCAO_DIGITAL', 'ABANDONO_RECORRENTE'), 8, 0),
    if(abandoned_sessions > 1, 5, 0)) AS friction_points,
    coalesce(MAP {'IMPACTADO_SEM_ENGAJAMENTO': 6, 'SEM_CRM': 3, 'CONVERTIDO': -8, 'RESPONSIVO': -8,
    'INTERESSADO': -4}[crm_cluster], 0) AS crm_points,
    greatest(if(status IN ('INATIVO', 'ENCERRADO', 'BLOQUEADO'), 20, 0), if(is_active, 0, 16)) AS status_points,
    -greatest(if(paid_transfers > 0, 6, 0), if(contracts > 0, 4, 0), if(active_cards > 0, 3, 0),
    if(active_accounts > 0, 2, 0)) AS relationship_points,
    least(greatest(20 + transaction_points + login_points + card_points + credit_points + collection_points +
    friction_points
        + crm_points + status_points + relationship_points, 0), 100) AS churn_score
FROM customer_360
