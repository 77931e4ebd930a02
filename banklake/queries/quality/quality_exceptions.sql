WITH flags(source, row_id, defects) AS (
    SELECT 'silver_accounts', account_id,
        MAP {'customer_orphan': customer_orphan, 'dates_inconsistent': dates_inconsistent} FROM silver_accounts
    UNION ALL SELECT 'silver_cards', card_id,
        MAP {'customer_orphan': customer_orphan, 'dates_inconsistent': dates_inconsistent} FROM silver_cards
    UNION ALL SELECT 'silver_transactions', transaction_id,
        MAP {'account_orphan': account_orphan, 'customer_orphan': customer_orphan, 'is_future': is_future}
        FROM silver_transactions
    UNION ALL SELECT 'silver_card_purchases', purchase_id,
        MAP {'card_orphan': card_orphan, 'customer_orphan': customer_orphan, 'is_future': is_future}
        FROM silver_card_purchases
    UNION ALL SELECT 'silver_card_statements', statement_id,
        MAP {'card_orphan': card_orphan, 'customer_orphan': customer_orphan,
        'billed_missing': billed_missing, 'is_overpaid': is_overpaid, 'dates_inconsistent': dates_inconsistent}
        FROM silver_card_statements
    UNION ALL SELECT 'silver_proposals', proposal_id,
        MAP {'customer_orphan': customer_orphan, 'score_missing': score_missing,
        'is_future': is_future, 'amount_invalid': amount_invalid} FROM silver_proposals
    UNION ALL SELECT 'silver_contracts', contract_id,
        MAP {'customer_orphan': customer_orphan, 'proposal_orphan': proposal_orphan,
        'balance_negative': balance_negative, 'dates_inconsistent': dates_inconsistent} FROM silver_contracts
    UNION ALL SELECT 'silver_instalments', instalment_id,
        MAP {'contract_orphan': contract_orphan, 'customer_orphan': customer_orphan,
        'is_overpaid': is_overpaid, 'paid_too_early': paid_too_early} FROM silver_instalments
    UNION ALL SELECT 'silver_customers', customer_id,
        MAP {'income_missing': income_band = 'NAO_INFORMADO', 'no_birth_date': birth_date IS NULL} FROM silver_customers
    UNION ALL SELECT 'customer_profile', customer_id, MAP {'no_score': credit_score IS NULL, 'no_state': state IS NULL}
        FROM customer_profile
)
SELECT source, row_id, flag.key AS defect FROM (SELECT source, row_id, unnest(map_entries(defects)) AS flag FROM flags)
    WHERE flag.value
UNION ALL SELECT 'silver_accounts', account_id, balance_defect FROM silver_accounts WHERE balance_defect IS NOT NULL
UNION ALL SELECT 'silver_cards', card_id, limit_defect FROM silver_cards WHERE limit_defect IS NOT NULL
UNION ALL SELECT 'silver_transactions', transaction_id, amount_defect FROM silver_transactions
    WHERE amount_defect IS NOT NULL
UNION ALL SELECT 'silver_card_purchases', purchase_id, amount_defect FROM silver_card_purchases
    WHERE amount_defect IS NOT NULL
