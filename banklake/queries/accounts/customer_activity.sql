WITH held AS (
    SELECT customer_id, count(*) AS accounts, count(*) FILTER (status = 'ATIVA') AS active_accounts,
        sum(balance) AS account_balance, min(opened_on) AS first_opened_on
    FROM silver_accounts WHERE NOT customer_orphan GROUP BY ALL
), moved AS (
    SELECT customer_id, count(*) AS transactions, count(*) FILTER (is_valid) AS valid,
        sum(amount) FILTER (is_valid) AS transacted,
        max(occurred_at::DATE) FILTER (is_valid) AS last_on, count(DISTINCT month) FILTER (is_valid) AS months,
        count(*) FILTER (is_valid AND tx_type = 'PIX_ENVIADO') AS sent,
        count(*) FILTER (is_valid AND tx_type = 'PIX_RECEBIDO') AS received
    FROM silver_transactions WHERE NOT customer_orphan GROUP BY ALL
)
SELECT customer_id, coalesce(accounts, 0) AS accounts, coalesce(active_accounts, 0) AS active_accounts,
    coalesce(account_balance, 0) AS account_balance, first_opened_on, coalesce(transactions, 0) AS transactions,
    coalesce(valid, 0) AS valid_transactions, coalesce(transacted, 0) AS transacted,
    coalesce(round((transacted / nullif(valid, 0))::DECIMAL(28, 8), 2), 0) AS avg_ticket,
    last_on AS last_transaction_on, (DATE '2026-12-31' - last_on)::INTEGER AS days_since_transaction,
    coalesce(months, 0) AS active_months, coalesce(sent, 0) AS pix_sent, coalesce(received, 0) AS pix_received,
    CASE WHEN last_on IS NULL THEN 'SEM_MOVIMENTO' WHEN days_since_transaction > 180 THEN 'INATIVO_TRANSACIONAL'
         WHEN days_since_transaction > 90 THEN 'BAIXA_ATIVIDADE' WHEN valid < 100 THEN 'ATIVIDADE_MEDIA'
         ELSE 'ALTA_ATIVIDADE' END AS activity_cluster
FROM held FULL JOIN moved USING (customer_id)
