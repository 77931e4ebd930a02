SELECT 'CREDITO' AS domain, m.product, subproduct, count(*) AS operations, count(DISTINCT m.customer_id) AS customers,
    sum(amount) AS volume, sum(balance) AS current_balance, count(*) FILTER (is_delinquent) AS delinquent,
    count(*) FILTER (is_npl) AS npl
FROM contract_mart m JOIN silver_contracts USING (contract_id) JOIN contract_indicators USING (contract_id) GROUP BY ALL
UNION ALL
SELECT 'PORTABILIDADE', product, subproduct, count(*), count(DISTINCT customer_id), sum(balance),
    sum(if(status = 'PAGA', balance, 0)),
    count(*) - count(ported_no), count(*) FILTER (status = 'REPROVADA_RISCO')
FROM transfer_decisions JOIN transfer_mart USING (contract_id) GROUP BY ALL
UNION ALL
SELECT 'CARTAO', 'CARTAO_CREDITO', 'FATURAS', count(*), count(DISTINCT customer_id), sum(billed), sum(paid),
    count(*) FILTER (days_past_due > 0), count(*) FILTER (days_past_due > 90)
FROM silver_card_statements
