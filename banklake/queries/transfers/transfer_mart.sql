SELECT contract_id, strftime(requested_on, '%Y-%m') AS month, b.name AS bank_name, b.segment AS bank_segment,
    CASE m.subproduct WHEN 'CONSIGNADO' THEN m.product WHEN 'RENOVACAO_REFIN' THEN 'PORTABILIDADE_REFIN'
         ELSE 'PORTABILIDADE_CREDITO_PESSOAL' END AS product,
    if(m.subproduct IN ('CONSIGNADO', 'RENOVACAO_REFIN'), m.subproduct, 'CREDITO_PESSOAL') AS subproduct,
    if(m.origin = 'OPEN_FINANCE', 'OUTROS', m.origin) AS origin,
    MAP {'PERDIDA_TAXA': 'TAXA_NAO_COMPETITIVA', 'CANCELADA_CLIENTE': 'CLIENTE_DESISTIU',
    'RETIDA_BANCO_ORIGEM': 'RETENCAO_BANCO_ORIGEM',
         'REPROVADA_RISCO': 'RISCO_CREDITO', 'DOCUMENTACAO_PENDENTE': 'DOCUMENTACAO_PENDENTE'}[d.status] AS loss_reason,
    (paid_on - requested_on)::INTEGER AS days_to_payout,
        (transfer.answered_on - transfer.sent_on)::INTEGER AS days_to_answer,
    (gain >= 0.015) IS TRUE AS is_competitive,
    if(d.status = 'PAGA', row_number() OVER (PARTITION BY d.status ORDER BY contract_id), NULL) AS ported_no
FROM transfer_decisions d JOIN contract_mart m USING (contract_id) JOIN loan_contracts USING (contract_id)
LEFT JOIN bank_catalog b ON b.kind = 'BANK' AND b.code = bank_code
