SELECT (row_number() OVER (ORDER BY risk_class, churn_score DESC, npl_balance DESC, customer_id))::INTEGER AS list_rank,
    customer_id, full_name, segment, rating, state, region, income, risk_class, churn_band, churn_score, profile,
    next_action,
    retention_action, contracts, loan_balance, npl_balance, recovered
FROM executive_customer_view QUALIFY list_rank <= 10000
