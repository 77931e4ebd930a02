SELECT customer_id, count(*) AS transfer_requests, count(*) FILTER (status = 'PAGA') AS paid_transfers,
    transfer_requests - paid_transfers AS unpaid_transfers, coalesce(sum(balance), 0) AS requested_balance,
    coalesce(sum(balance) FILTER (status = 'PAGA'), 0) AS paid_balance,
    coalesce(sum(cash_released), 0) AS cash_released,
    round(avg(gain)::DECIMAL(28, 12), 4) AS avg_gain, max(requested_on) AS last_requested_on,
    max(paid_on) AS last_paid_on,
    CASE WHEN paid_transfers > 0 THEN 'CONVERTEU_PORTABILIDADE'
        WHEN transfer_requests = 1 THEN 'SOLICITANTE_PORTABILIDADE'
         ELSE 'RECORRENTE_NAO_CONVERTIDO' END AS transfer_cluster
FROM transfer_decisions GROUP BY customer_id
