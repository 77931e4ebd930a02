SELECT 'raw_cards' AS check_name, count(*) AS qty FROM holdings WHERE kind = 'CARD'
UNION ALL SELECT 'raw_purchases', count(*) FROM card_purchases
UNION ALL SELECT 'raw_statements', count(*) FROM card_statements
UNION ALL SELECT 'raw_payments', count(*) FROM statement_payments
UNION ALL SELECT 'payments', count(*) FROM statement_payments
UNION ALL SELECT 'cards', count(*) FROM silver_cards
UNION ALL SELECT 'cards_orphan', count(*) FROM silver_cards WHERE customer_orphan
UNION ALL SELECT 'limit_missing', count(*) FROM silver_cards WHERE limit_defect = 'MISSING'
UNION ALL SELECT 'limit_outlier', count(*) FROM silver_cards WHERE limit_defect = 'OUTLIER'
UNION ALL SELECT 'customers_with_card', count(DISTINCT customer_id) FROM silver_cards WHERE NOT customer_orphan
UNION ALL SELECT 'customers_with_active_card', count(DISTINCT customer_id) FROM silver_cards WHERE NOT customer_orphan
    AND status = 'ATIVO'
UNION ALL SELECT 'purchases', count(*) FROM silver_card_purchases
UNION ALL SELECT 'purchases_card_orphan', count(*) FROM silver_card_purchases WHERE card_orphan
UNION ALL SELECT 'purchases_valid', count(*) FROM silver_card_purchases WHERE is_valid
UNION ALL SELECT 'amount_missing', count(*) FROM silver_card_purchases WHERE amount_defect = 'MISSING'
UNION ALL SELECT 'amount_negative', count(*) FROM silver_card_purchases WHERE amount_defect = 'NEGATIVE'
UNION ALL SELECT 'statements', count(*) FROM silver_card_statements
UNION ALL SELECT 'statements_card_orphan', count(*) FROM silver_card_statements WHERE card_orphan
UNION ALL SELECT 'statements_billed_missing', count(*) FROM silver_card_statements WHERE billed_missing
UNION ALL SELECT 'statements_overpaid', count(*) FROM silver_card_statements WHERE is_overpaid
