SELECT month, product, channel, count(*) AS proposals, count(*) FILTER (status = 'APROVADA') AS approved,
    count(*) FILTER (status = 'REPROVADA') AS refused, count(*) FILTER (status = 'CANCELADA') AS cancelled,
    round((approved / proposals)::DECIMAL(28, 12), 4) AS approval_rate, sum(amount) AS requested,
    round(avg(rate)::DECIMAL(28, 12), 4) AS avg_rate, round(avg(commitment)::DECIMAL(28, 12), 4) AS avg_commitment
FROM silver_proposals WHERE NOT (customer_orphan OR is_future) GROUP BY month, product, channel
