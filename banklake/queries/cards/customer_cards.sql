WITH held AS (
    SELECT customer_id, count(*) AS cards, count(*) FILTER (status = 'ATIVO') AS active_cards,
        count(*) FILTER (status = 'CANCELADO') AS cancelled_cards, sum(credit_limit) AS total_limit,
        round((sum(credit_limit) / count(*))::DECIMAL(28, 8), 2) AS avg_limit
    FROM silver_cards WHERE NOT customer_orphan GROUP BY ALL
), spent AS (
    SELECT customer_id, count(*) FILTER (is_valid) AS valid_purchases, sum(amount) FILTER (is_valid) AS purchased,
        max(occurred_at::DATE) FILTER (is_valid) AS last_purchase_on
    FROM silver_card_purchases WHERE NOT customer_orphan GROUP BY ALL
), bills AS (
    SELECT customer_id, count(*) AS statements, sum(billed) AS billed,
        max(coalesce(days_past_due, 0)) AS worst_statement_dpd,
        count(*) FILTER (days_past_due > 0) AS late_statements, count(*) FILTER (is_revolving) AS revolving_uses,
        count(*) FILTER (is_minimum_payment) AS minimum_payments
    FROM silver_card_statements WHERE NOT customer_orphan GROUP BY ALL
), filled AS (
    SELECT customer_id, last_purchase_on, coalesce(COLUMNS(* EXCLUDE (customer_id, last_purchase_on)), 0)
    FROM (FROM held FULL JOIN spent USING (customer_id) FULL JOIN bills USING (customer_id))
)
SELECT customer_id, cards, active_cards, cancelled_cards, total_limit, avg_limit, valid_purchases, purchased,
    last_purchase_on, statements, billed, worst_statement_dpd, late_statements, revolving_uses, minimum_payments,
    CASE WHEN active_cards < 1 THEN 'SEM_CARTAO_ATIVO' WHEN worst_statement_dpd > 89 THEN 'RISCO_ALTO_CARTAO'
         WHEN worst_statement_dpd > 29 THEN 'RISCO_MEDIO_CARTAO' WHEN valid_purchases < 50 THEN 'USO_MODERADO_CARTAO'
         ELSE 'ALTO_USO_CARTAO' END AS card_cluster,
    worst_statement_dpd > 89 OR greatest(revolving_uses, minimum_payments) > 2 AS card_risk
FROM filled
