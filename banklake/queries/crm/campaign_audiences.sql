WITH admitted AS (
    SELECT customer_id, 'CLIENTES_ATIVOS' AS audience FROM customer_360 WHERE is_active
    UNION SELECT customer_id, 'SCORE_BOM' FROM customer_360 WHERE is_active AND credit_score > 649
    UNION SELECT customer_id, 'COM_CREDITO_ATIVO' FROM customer_360 WHERE contracts > 0
    UNION SELECT customer_id, 'SEM_PORTABILIDADE_PAGA' FROM customer_360 WHERE contracts > 0 AND paid_transfers < 1
    UNION SELECT customer_id, 'APTO_RENOVACAO' FROM contract_mart JOIN contract_indicators USING (contract_id)
        WHERE renewal_eligible
    UNION SELECT customer_id, 'CONSIGNADO' FROM contract_mart WHERE subproduct = 'CONSIGNADO'
    UNION SELECT customer_id, segment FROM customer_360 WHERE segment IN ('CONSIGNADO', 'DIGITAL', 'ALTA_RENDA')
    UNION SELECT customer_id, if(activity_cluster IN ('ALTA_ATIVIDADE', 'ATIVIDADE_MEDIA'), 'DIGITAL',
        'BAIXA_ATIVIDADE') FROM customer_activity
    UNION SELECT customer_id, 'ALTA_RENDA' FROM customer_360 WHERE segment = 'INVESTIDOR' OR income >= 10000
    UNION SELECT customer_id, 'RISCO_CHURN' FROM customer_360 WHERE early_churn
    UNION SELECT customer_id, 'everyone' FROM customer_360
)
SELECT code AS campaign_code, customer_id,
    coalesce(MAP {'A': 'ALTA_PROPENSAO', 'B': 'MEDIA_PROPENSAO', 'C': 'BAIXA_PROPENSAO'}[who.rating],
    'RISCO/SEM_SCORE') AS propensity
FROM admitted JOIN customer_360 who USING (customer_id)
JOIN bank_catalog c ON kind = 'CAMPAIGN' AND admitted.audience = if(c.audience IN (
    'CLIENTES_ATIVOS', 'SCORE_BOM', 'COM_CREDITO_ATIVO', 'SEM_PORTABILIDADE_PAGA', 'APTO_RENOVACAO', 'CONSIGNADO',
    'BAIXA_ATIVIDADE', 'DIGITAL', 'ALTA_RENDA', 'RISCO_CHURN'), c.audience, 'everyone')
