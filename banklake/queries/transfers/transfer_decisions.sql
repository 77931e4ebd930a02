WITH judged AS (
    SELECT contract_id, c.customer_id, transfer AS t, transfer.decision_factor AS f,
        transfer.source_rate::DECIMAL(18, 4) - transfer.offered_rate AS gain,
        CASE WHEN c.days_past_due > 89 THEN 'REPROVADA_RISCO'
             WHEN f < CASE WHEN gain >= 0.015 THEN 0.58 WHEN gain >= 0.005 THEN 0.42 END THEN 'PAGA'
             WHEN f < 0.45 AND gain < 0.002 THEN 'PERDIDA_TAXA'
             WHEN (f < 0.34) IS NOT TRUE THEN 'EM_ANALISE' WHEN f >= 0.24 THEN 'DOCUMENTACAO_PENDENTE'
             WHEN f >= 0.12 THEN 'RETIDA_BANCO_ORIGEM' ELSE 'CANCELADA_CLIENTE' END AS decision
    FROM silver_contracts c JOIN loan_contracts USING (contract_id)
    WHERE transfer IS NOT NULL AND c.status IN ('ATIVO', 'RENEGOCIADO') AND c.balance > 1000 AND c.rate > 0
        AND NOT customer_orphan
)
SELECT contract_id, customer_id, t.bank_code, t.channel, t.requested_on, t.balance, gain, decision AS status,
    if(decision = 'PAGA', t.payout_on, NULL) AS paid_on, if(decision = 'PAGA', t.cash_out, 0) AS cash_released
FROM judged
