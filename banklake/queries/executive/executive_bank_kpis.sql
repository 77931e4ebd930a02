SELECT
    (SELECT count(*) FROM customer_profile) AS customers,
    (SELECT round(avg(is_active::INTEGER)::DECIMAL(28, 12), 4) FROM customer_profile) AS active_share,
    (SELECT count(*) FROM silver_accounts) AS accounts,
    (SELECT coalesce(sum(balance), 0) FROM silver_accounts) AS account_balance,
    (SELECT count(*) FROM silver_transactions WHERE is_valid) AS valid_transactions,
    (SELECT coalesce(sum(amount), 0) FROM silver_transactions WHERE is_valid) AS transacted,
    (SELECT count(*) FROM silver_cards WHERE status = 'ATIVO') AS active_cards,
    (SELECT coalesce(sum(credit_limit), 0) FROM silver_cards) AS total_limit,
    (SELECT coalesce(sum(billed), 0) FROM silver_card_statements) AS card_billed,
    (SELECT coalesce(sum(paid), 0) FROM silver_card_statements) AS card_paid,
    (SELECT count(*) FROM silver_contracts) AS contracts,
    (SELECT coalesce(sum(balance), 0) FROM silver_contracts) AS loan_balance,
    (SELECT round((sum(if(dpd_bucket = 'NPL_90_PLUS', balance, 0)) / nullif(sum(balance), 0))::DECIMAL(28, 12), 4)
        FROM silver_contracts) AS npl_share,
    (SELECT count(*) FROM transfer_decisions) AS transfer_requests,
    (SELECT round(avg((status = 'PAGA')::INTEGER)::DECIMAL(28, 12), 4) FROM transfer_decisions) AS transfer_conversion,
    (SELECT coalesce(sum(revenue), 0) FROM crm_offer_mart) AS crm_revenue,
    (SELECT round((count(*) FILTER (is_converted) / nullif(count(*) FILTER (is_sent), 0))::DECIMAL(28, 12), 4)
     FROM crm_offer_mart JOIN crm_offers USING (offer_id)) AS crm_conversion,
    (SELECT count(DISTINCT session_id) FROM digital_event_mart) AS sessions,
    (SELECT round((count(*) FILTER (event_order = 6) / nullif(count(DISTINCT session_id), 0))::DECIMAL(28, 12), 4)
     FROM digital_event_mart) AS digital_completion,
    (SELECT count(*) FROM collection_mart) AS contacts,
    (SELECT coalesce(sum(recovered), 0) FROM collection_mart) AS recovered,
    (SELECT round(avg(churn_risk::INTEGER)::DECIMAL(28, 12), 4) FROM churn_mart) AS churn_risk_share,
    (SELECT round(avg(churn_score)::DECIMAL(28, 8), 2) FROM churn_mart) AS avg_churn_score
