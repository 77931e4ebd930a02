WITH card_rates AS (
    SELECT holding_id AS card_id, TRY_CAST(revolving_rate::VARCHAR AS DECIMAL(18, 4)) AS rate
    FROM holdings WHERE kind = 'CARD'
), repayments AS (
    FROM silver_instalments WHERE paid > 0 AND amount > 0
    QUALIFY instalment_id = min(instalment_id) OVER (PARTITION BY contract_id, instalment_no)
), earnings AS (
    SELECT 'loan' AS source, paid_on AS day, TRY_CAST((
        (1 - pow(1 + rate::DOUBLE, instalment_no - 1 - term)) / (1 - pow(1 + rate::DOUBLE, -term))
        * least(paid::DOUBLE / r.amount::DOUBLE, 1) * (c.amount::DECIMAL(30, 2) * rate)::VARCHAR::DOUBLE
    )::VARCHAR AS DECIMAL(18, 2)) AS earned
    FROM repayments r JOIN silver_contracts c USING (contract_id)
    WHERE rate > 0 AND rate <= 1 AND instalment_no BETWEEN 1 AND term
    UNION ALL
    SELECT 'card', due_on, round((s.billed::DECIMAL(30, 2) - s.paid) * rate, 2)
    FROM silver_card_statements s JOIN card_rates USING (card_id) JOIN card_statements USING (statement_id)
    WHERE is_revolving AND rate BETWEEN 0 AND 1
    UNION ALL SELECT 'fee', occurred_at::DATE, amount FROM latest_transactions WHERE is_valid AND tx_type = 'TARIFA'
    UNION ALL SELECT 'campaign', converted_on, revenue FROM crm_conversions
)
SELECT strftime(day, '%Y-%m') AS month, sum(if(source = 'loan', earned, 0)) AS loan_interest,
    sum(if(source = 'card', earned, 0)) AS revolving_interest, sum(if(source = 'fee', earned, 0)) AS account_fees,
    sum(if(source = 'campaign', earned, 0)) AS campaign_revenue, sum(earned) AS estimated_revenue
FROM earnings WHERE earned > 0 AND year(day) < 2027 GROUP BY 1
