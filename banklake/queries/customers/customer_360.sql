SELECT customer_id, income, segment, rating, credit_score, state, region, status, is_active, days_since_login,
    coalesce(COLUMNS('^(active_accounts|account_balance|valid_transactions|transacted)$'), 0) AS '\1',
    days_since_transaction, activity_cluster,
    coalesce(COLUMNS('^(active_cards|cancelled_cards|total_limit|purchased)$'), 0) AS '\1',
    coalesce(card_cluster, 'SEM_CARTAO') AS card_cluster, card_risk IS TRUE AS card_risk,
    coalesce(contracts, 0) AS contracts, coalesce(loan_balance, 0) AS loan_balance,
    coalesce(npl_balance, 0) AS npl_balance,
    coalesce(worst_dpd, 0) AS worst_dpd, coalesce(credit_cluster, 'SEM_CREDITO') AS credit_cluster,
    credit_risk IS TRUE AS credit_risk,
    coalesce(COLUMNS('^(transfer_requests|paid_transfers)$'), 0) AS '\1',
    coalesce(transfer_cluster, 'SEM_PORTABILIDADE') AS transfer_cluster,
    coalesce(COLUMNS('^(offers|conversions|crm_revenue)$'), 0) AS '\1', coalesce(crm_cluster, 'SEM_CRM') AS crm_cluster,
    coalesce(COLUMNS('^(sessions|abandoned_sessions)$'), 0) AS '\1',
    coalesce(digital_cluster, 'SEM_DIGITAL') AS digital_cluster,
    coalesce(contacts, 0) AS contacts, coalesce(broken_settlements, 0) AS broken_settlements,
    coalesce(contacted_overdue, 0) AS contacted_overdue, coalesce(recovered, 0) AS recovered,
    coalesce(collection_cluster, 'SEM_COBRANCA') AS collection_cluster, collection_risk IS TRUE AS collection_risk,
    NOT is_active OR ((days_since_login > 90) IS TRUE AND (days_since_transaction <= 120) IS NOT TRUE) AS early_churn
FROM silver_customers JOIN customer_profile USING (customer_id)
LEFT JOIN customer_activity USING (customer_id) LEFT JOIN customer_cards USING (customer_id)
LEFT JOIN customer_credit USING (customer_id) LEFT JOIN customer_transfers USING (customer_id)
LEFT JOIN customer_crm USING (customer_id) LEFT JOIN customer_digital USING (customer_id)
LEFT JOIN customer_collections USING (customer_id)
