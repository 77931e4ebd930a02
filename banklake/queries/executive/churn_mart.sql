SELECT customer_id, '2026-12' AS month, segment, churn_score,
    CASE WHEN churn_score < 35 THEN 'CHURN_BAIXO' WHEN churn_score < 55 THEN 'CHURN_MEDIO'
        WHEN churn_score < 75 THEN 'CHURN_ALTO'
         ELSE 'CHURN_CRITICO' END AS churn_band,
    churn_score > 54 AS churn_risk, churn_score > 74 AS churn_critical,
    CASE churn_band WHEN 'CHURN_BAIXO' THEN 'MANTER_RELACIONAMENTO' WHEN 'CHURN_MEDIO' THEN 'NUTRICAO_PREVENTIVA'
         WHEN 'CHURN_CRITICO' THEN 'ACIONAR_RETENCAO_URGENTE'
         ELSE if(contacts > 0, 'RETENCAO_COM_COBRANCA', if(friction_points = 8, 'MELHORAR_EXPERIENCIA_DIGITAL',
              if(cancelled_cards > 0, 'OFERTA_REATIVACAO_CARTAO', 'NUTRICAO_PREVENTIVA'))) END AS retention_action
FROM customer_360 JOIN churn_points USING (customer_id)
