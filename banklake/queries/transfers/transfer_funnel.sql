SELECT month, m.product, d.channel, origin, bank_name, bank_segment, count(*) AS requests, count(ported_no) AS paid,
    count(*) FILTER (d.status = 'EM_ANALISE') AS in_analysis, requests - paid AS unpaid,
    round((paid / requests)::DECIMAL(28, 12), 4) AS conversion_rate, coalesce(sum(d.balance), 0) AS requested_balance,
    coalesce(sum(d.balance) FILTER (d.status = 'PAGA'), 0) AS paid_balance,
    coalesce(sum(cash_released), 0) AS cash_released,
    round(avg(transfer.source_rate)::DECIMAL(28, 12), 4) AS avg_source_rate,
    round(avg(transfer.offered_rate)::DECIMAL(28, 12), 4) AS avg_offered_rate,
    round(avg(gain)::DECIMAL(28, 12), 4) AS avg_gain
FROM transfer_decisions d JOIN transfer_mart m USING (contract_id) JOIN loan_contracts USING (contract_id)
GROUP BY 1, 2, 3, 4, 5, 6
