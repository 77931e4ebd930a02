WITH requests AS (
    SELECT month, d.channel, d.balance, loss_reason,
        [d.requested_on, c.transfer.sent_on, c.transfer.answered_on, d.paid_on] AS days,
        coalesce(list_max([n FOR n IN [1, 2, 3, 4] IF days[n] <= DATE '2026-12-31']), 1) AS last_stage
    FROM transfer_decisions d JOIN transfer_mart USING (contract_id) JOIN loan_contracts c USING (contract_id)
), stages AS (
    SELECT month, channel, stage_no, count(*) FILTER (stage_no <= last_stage) AS reached,
        coalesce(sum(balance) FILTER (stage_no <= last_stage), 0) AS balance,
        count(*) FILTER (stage_no = last_stage) AS stopped, count(loss_reason) FILTER (stage_no = last_stage) AS lost,
        avg(days[stage_no] - days[stage_no - 1]) FILTER (stage_no <= last_stage) AS mean_days
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS stage_no FROM requests) GROUP BY ALL
)
SELECT month, channel, stage_no, ['REQUESTED', 'SENT', 'ANSWERED', 'PAID'][stage_no] AS stage,
    reached, balance, stopped, lost,
    round((reached / nullif(lag(reached) OVER (PARTITION BY month, channel ORDER BY stage_no), 0))::DECIMAL(28, 12), 4)
        AS step_rate,
    round(mean_days::DECIMAL(28, 8), 2) AS avg_days
FROM stages
