WITH last_reviews AS (
    SELECT strftime(as_of, '%Y-%m') AS month, product, total_limit, total_limit - available_limit AS in_use
    FROM card_limit_history JOIN silver_cards USING (card_id)
    WHERE as_of IS NOT NULL AND total_limit > 0 AND available_limit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY card_id, month ORDER BY as_of DESC, total_limit DESC,
        available_limit DESC) = 1
)
SELECT month, product, count(*) AS cards, count(*) FILTER (10 * in_use >= 9 * total_limit) AS exhausted_cards,
    sum(total_limit) AS granted, sum(in_use) AS used, round((used / granted)::DECIMAL(28, 12), 4) AS usage_share
FROM last_reviews GROUP BY 1, 2
