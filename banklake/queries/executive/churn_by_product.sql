WITH held AS (
    SELECT customer_id, 'CONTA' AS family FROM customer_360 WHERE active_accounts >= 1
    UNION ALL SELECT customer_id, 'CARTAO' FROM customer_360 WHERE active_cards >= 1
    UNION ALL SELECT customer_id, 'CREDITO' FROM customer_360 WHERE loan_balance > 0
    UNION ALL SELECT customer_id, 'PORTABILIDADE' FROM customer_360 WHERE paid_transfers >= 1
)
SELECT coalesce(family, 'SEM_PRODUTO') AS product_family, m.segment, count(*) AS customers,
    count(*) FILTER (churn_risk) AS at_risk, count(*) FILTER (churn_critical) AS critical,
    round((at_risk / customers)::DECIMAL(28, 12), 4) AS at_risk_share,
    round(avg(churn_score)::DECIMAL(28, 8), 2) AS avg_churn_score,
    sum(if(churn_risk, account_balance, 0)) AS account_balance_at_risk,
    sum(if(churn_risk, loan_balance, 0)) AS loan_balance_at_risk
FROM churn_mart m JOIN customer_360 USING (customer_id) LEFT JOIN held USING (customer_id) GROUP BY 1, 2
