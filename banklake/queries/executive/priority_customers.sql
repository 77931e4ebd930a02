SELECT (row_number() OVER (ORDER BY churn_score DESC, npl_balance DESC, loan_balance DESC,
    customer_id))::INTEGER AS list_rank,
    customer_id, full_name, segment, risk_class, churn_score, profile, loan_balance, npl_balance, next_action,
    retention_action
FROM executive_customer_view WHERE npl_balance > 0 OR churn_score > 74 OR risk_class = 'ALTO_RISCO'
QUALIFY list_rank <= 500
