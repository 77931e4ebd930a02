SELECT segment, state, region, churn_band, risk_class, profile, count(*) AS customers,
    count(*) FILTER (is_active) AS active_customers,
    round(avg(credit_score)::DECIMAL(28, 8), 2) AS avg_credit_score,
    round(avg(income)::DECIMAL(28, 8), 2) AS avg_income,
    round(avg(churn_score)::DECIMAL(28, 8), 2) AS avg_churn_score, sum(account_balance) AS account_balance,
    sum(transacted) AS transacted,
    sum(active_cards)::BIGINT AS active_cards, sum(total_limit) AS total_limit, sum(purchased) AS purchased,
    sum(contracts)::BIGINT AS contracts, sum(loan_balance) AS loan_balance, sum(npl_balance) AS npl_balance,
    sum(COLUMNS('^(transfer_requests|paid_transfers|offers|conversions)$'))::BIGINT AS '\1',
    sum(crm_revenue) AS crm_revenue,
    sum(COLUMNS('^(sessions|abandoned_sessions|contacts|broken_settlements)$'))::BIGINT AS '\1',
    sum(recovered) AS recovered
FROM customer_360 JOIN (SELECT customer_id, churn_score, churn_band, risk_class, profile
    FROM executive_customer_view) USING (customer_id)
GROUP BY 1, 2, 3, 4, 5, 6
