WITH rounded AS (SELECT *, TRY_CAST(balance::VARCHAR AS DECIMAL(18, 2)) AS owed FROM loan_contracts)
SELECT contract_id, proposal_id, customer_id, upper(trim(product, ' ')) AS product,
    upper(trim(channel, ' ')) AS channel,
    upper(trim(status, ' ')) AS status, proposed_on, signed_on, released_on, first_due_on,
    strftime(signed_on, '%Y-%m') AS month,
    TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2)) AS amount,
    TRY_CAST(released_amount::VARCHAR AS DECIMAL(18, 2)) AS released_amount,
    term, TRY_CAST(rate::VARCHAR AS DECIMAL(18, 4)) AS rate, CASE WHEN owed >= 0 THEN owed END AS balance,
    days_past_due,
    CASE WHEN (days_past_due BETWEEN 0 AND 90) IS NOT TRUE THEN 'NPL_90_PLUS'
        WHEN days_past_due > 60 THEN 'ATRASO_61_90'
         WHEN days_past_due > 30 THEN 'ATRASO_31_60' WHEN days_past_due > 0 THEN 'ATRASO_1_30'
         ELSE 'ADIMPLENTE' END AS dpd_bucket,
    (owed < 0) IS TRUE AS balance_negative, (signed_on < proposed_on) IS TRUE AS dates_inconsistent,
    customer_id NOT IN (SELECT customer_id FROM silver_customers) AS customer_orphan,
    proposal_id NOT IN (SELECT proposal_id FROM loan_proposals) AS proposal_orphan
FROM rounded
