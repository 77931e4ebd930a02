WITH signs AS (
    SELECT customer_id, segment, is_active, active_accounts >= 1 AS has_active_account,
        (days_since_transaction < 91) IS TRUE AS transacted_lately, active_cards >= 1 AS has_active_card,
        customer_id IN (SELECT customer_id FROM silver_contracts WHERE status = 'ATIVO') AS has_running_loan,
        (days_since_login < 91) IS TRUE AS logged_in_lately
    FROM customer_360
)
SELECT *, true IN (has_active_account, transacted_lately, has_active_card, has_running_loan,
    logged_in_lately) AS uses_bank,
    CASE WHEN is_active = uses_bank THEN 'CONSISTENT' WHEN is_active THEN 'DORMANT'
        ELSE 'INACTIVE_BUT_IN_USE' END AS finding
FROM signs
