SELECT proposal_id, customer_id, upper(trim(product, ' ')) AS product, upper(trim(channel, ' ')) AS channel,
    proposed_on,
    strftime(proposed_on, '%Y-%m') AS month, TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2)) AS amount, term,
    TRY_CAST(rate::VARCHAR AS DECIMAL(18, 4)) AS rate,
    TRY_CAST(declared_income::VARCHAR AS DECIMAL(18, 2)) AS declared_income,
    TRY_CAST(commitment::VARCHAR AS DECIMAL(18, 4)) AS commitment, engine_score,
    upper(trim(engine_rating, ' ')) AS engine_rating,
    upper(trim(status, ' ')) AS status, upper(trim(refusal_reason, ' ')) AS refusal_reason,
    engine_score IS NULL AS score_missing,
    (year(proposed_on) > 2026) IS TRUE AS is_future,
        (TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2)) <= 0) IS TRUE AS amount_invalid,
    customer_id NOT IN (SELECT customer_id FROM silver_customers) AS customer_orphan
FROM loan_proposals
