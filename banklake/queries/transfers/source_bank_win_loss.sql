WITH tallied AS (
    SELECT *, count(loss_reason) OVER (PARTITION BY bank_name, bank_segment, loss_reason) AS times
    FROM transfer_decisions JOIN transfer_mart USING (contract_id)
)
SELECT bank_name, bank_segment, count(*) AS requests, count(ported_no) AS won, count(loss_reason) AS lost,
    round((won / requests)::DECIMAL(28, 12), 4) AS conversion_rate,
    coalesce(sum(balance) FILTER (status = 'PAGA'), 0) AS won_balance,
    coalesce(sum(balance) FILTER (loss_reason IS NOT NULL), 0) AS lost_balance,
    round(avg(gain)::DECIMAL(28, 12), 4) AS avg_gain,
    round(avg(days_to_payout)::DECIMAL(28, 8), 2) AS avg_days_to_payout,
    first(loss_reason ORDER BY times DESC, loss_reason) AS top_loss_reason
FROM tallied GROUP BY bank_name, bank_segment
