WITH facts AS (
    SELECT 'TRANSACTION' AS fact, occurred_at::DATE AS day, t.customer_id, a.product, t.channel, amount
    FROM silver_transactions t LEFT JOIN silver_accounts a USING (account_id) WHERE is_valid
    UNION ALL SELECT 'PURCHASE', occurred_at::DATE, p.customer_id, c.product, p.channel, amount
    FROM silver_card_purchases p LEFT JOIN silver_cards c USING (card_id) WHERE is_valid
    UNION ALL SELECT 'STATEMENT', TRY_CAST(month || '-01' AS DATE), s.customer_id, c.product, NULL, billed
    FROM silver_card_statements s LEFT JOIN silver_cards c USING (card_id)
    UNION ALL SELECT 'PROPOSAL', proposed_on, customer_id, product, channel, amount FROM silver_proposals
    UNION ALL SELECT 'CONTRACT', signed_on, customer_id, product, channel, amount FROM silver_contracts
    UNION ALL SELECT 'TRANSFER', requested_on, customer_id, product, channel, balance
    FROM transfer_decisions JOIN transfer_mart USING (contract_id)
)
SELECT fact, if(year(day) BETWEEN 2020 AND 2026, strftime(day, '%Y-%m'), 'DESCONHECIDO') AS month,
    coalesce(segment, 'DESCONHECIDO') AS segment, coalesce(nullif(product, ''), 'DESCONHECIDO') AS product,
    coalesce(nullif(channel, ''), 'DESCONHECIDO') AS channel, count(*) AS row_count, coalesce(sum(amount), 0) AS amount
FROM facts LEFT JOIN customer_profile USING (customer_id)
GROUP BY 1, 2, 3, 4, 5
