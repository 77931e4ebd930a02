SELECT card_id, customer_id, customer_orphan, entry_no::INTEGER AS entry_no, review.as_of,
    TRY_CAST(review.total_limit::VARCHAR AS DECIMAL(18, 2)) AS total_limit,
    TRY_CAST(review.available_limit::VARCHAR AS DECIMAL(18, 2)) AS available_limit
FROM (SELECT holding_id AS card_id, unnest(limit_history) AS review, generate_subscripts(limit_history, 1) AS entry_no
    FROM holdings)
JOIN silver_cards USING (card_id)
