WITH loans AS (
    SELECT contract_id, balance, days_past_due, credit_score, renewal_eligible, is_delinquent, is_npl
    FROM silver_contracts JOIN contract_indicators USING (contract_id) LEFT JOIN customer_profile USING (customer_id)
), candidates(list_name, row_id, first, second, third) AS (
    SELECT 'top_transactors', customer_id, transacted, 0, 0 FROM customer_360
    UNION ALL SELECT 'top_card_spenders', customer_id, purchased, 0, 0 FROM customer_cards
    UNION ALL SELECT 'top_debtors', customer_id, loan_balance, 0, 0 FROM customer_360
    UNION ALL SELECT 'top_credit_risk', customer_id, npl_balance, 0, 0 FROM customer_360 WHERE credit_risk
    UNION ALL SELECT 'top_responders', customer_id, conversions, crm_revenue, 0 FROM customer_360 WHERE offers > 0
    UNION ALL SELECT 'top_churn_risk', customer_id, churn_score, 0, 0 FROM churn_mart WHERE churn_risk
    UNION ALL SELECT 'top_collection_risk', customer_id, broken_settlements, worst_contact_dpd, contacted_overdue
        FROM customer_collections SEMI JOIN customer_360 USING (customer_id) WHERE collection_risk
    UNION ALL SELECT 'top_renewals', contract_id, balance, credit_score, 0 FROM loans WHERE renewal_eligible
    UNION ALL SELECT 'riskiest_contracts', contract_id, is_npl::INTEGER, days_past_due, balance FROM loans WHERE is_npl
        OR is_delinquent
)
SELECT list_name, (row_number() OVER (PARTITION BY list_name
    ORDER BY first DESC NULLS LAST, second DESC NULLS LAST, third DESC NULLS LAST, row_id))::INTEGER AS list_rank,
    row_id
FROM candidates QUALIFY list_rank <= 100
