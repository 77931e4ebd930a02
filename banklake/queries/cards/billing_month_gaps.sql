WITH spine AS (
    SELECT card_id, strftime(unnest(generate_series(
        greatest(date_trunc('month', opened_on), DATE '2024-07-01'), DATE '2026-12-01', INTERVAL 1 MONTH)),
        '%Y-%m') AS month
    FROM silver_cards WHERE opened_on <= DATE '2026-12-31'
), laid_out AS (
    SELECT card_id, month, count(statement_id) AS statements, coalesce(sum(billed), 0) AS billed
    FROM spine LEFT JOIN silver_card_statements USING (card_id, month) GROUP BY ALL
)
SELECT *, statements = 0 AND sum(statements) OVER (PARTITION BY card_id ORDER BY month) > 0
    AND sum(statements) OVER (PARTITION BY card_id ORDER BY month DESC) > 0 AS is_gap
FROM laid_out
