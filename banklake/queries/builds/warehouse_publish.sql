WITH cells(table_name, texts) AS (
    SELECT 'silver_customers', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_customers)
    UNION ALL SELECT 'silver_accounts', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_accounts)
    UNION ALL SELECT 'silver_transactions', list_value(*COLUMNS(*))
        FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_transactions)
    UNION ALL SELECT 'silver_cards', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_cards)
    UNION ALL SELECT 'silver_card_purchases', list_value(*COLUMNS(*))
        FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_card_purchases)
    UNION ALL SELECT 'silver_card_statements', list_value(*COLUMNS(*))
        FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_card_statements)
    UNION ALL SELECT 'silver_proposals', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_proposals)
    UNION ALL SELECT 'silver_contracts', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_contracts)
    UNION ALL SELECT 'silver_instalments', list_value(*COLUMNS(*))
        FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_instalments)
    UNION ALL SELECT 'customer_activity', list_value(*COLUMNS(*))
        FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_activity)
    UNION ALL SELECT 'customer_cards', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_cards)
    UNION ALL SELECT 'customer_credit', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_credit)
    UNION ALL SELECT 'transaction_monthly_kpis', list_value(*COLUMNS(*))
        FROM (SELECT COLUMNS(*)::VARCHAR FROM transaction_monthly_kpis)
    UNION ALL SELECT 'card_billing_kpis', list_value(*COLUMNS(*))
        FROM (SELECT COLUMNS(*)::VARCHAR FROM card_billing_kpis)
    UNION ALL SELECT 'credit_portfolio_kpis', list_value(*COLUMNS(*))
        FROM (SELECT COLUMNS(*)::VARCHAR FROM credit_portfolio_kpis)
), published AS (
    SELECT unnest([
        'silver_customers', 'silver_accounts', 'silver_transactions', 'silver_cards', 'silver_card_purchases',
        'silver_card_statements', 'silver_proposals', 'silver_contracts', 'silver_instalments', 'customer_activity',
        'customer_cards', 'customer_credit', 'transaction_monthly_kpis', 'card_billing_kpis',
        'credit_portfolio_kpis']) AS table_name
)
SELECT table_name, count(texts) AS source_rows, count(texts) AS loaded_rows,
    coalesce(sum(len(texts) - list_count(texts)), 0)::BIGINT AS null_cells,
    coalesce(sum(len([text FOR text IN texts IF text = ''])), 0)::BIGINT AS empty_cells
FROM published LEFT JOIN cells USING (table_name) GROUP BY ALL
