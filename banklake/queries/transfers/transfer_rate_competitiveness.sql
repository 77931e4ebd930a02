SELECT d.channel,
    CASE WHEN gain < 0.002 THEN 'NONE' WHEN gain < 0.005 THEN 'MARGINAL' WHEN gain < 0.015 THEN 'MODERATE'
         WHEN gain >= 0.015 THEN 'COMPETITIVE' END AS gain_band,
    count(*) AS requests, count(ported_no) AS won, count(*) FILTER (d.status = 'PERDIDA_TAXA') AS lost_on_rate,
    round((won / requests)::DECIMAL(28, 12), 4) AS conversion_rate,
    round(avg(transfer.source_rate)::DECIMAL(28, 12), 4) AS avg_source_rate,
    round(avg(transfer.offered_rate)::DECIMAL(28, 12), 4) AS avg_offered_rate,
    round(avg(days_to_payout)::DECIMAL(28, 8), 2) AS avg_days_to_payout
FROM transfer_decisions d JOIN transfer_mart m USING (contract_id) JOIN loan_contracts USING (contract_id)
GROUP BY 1, 2
