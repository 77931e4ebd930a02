WITH held AS (
    SELECT card_id, product, date_trunc('month', opened_on) AS issued_in,
        if(status = 'CANCELADO' AND closed_on IS NOT NULL, date_trunc('month', greatest(closed_on, opened_on)), NULL)
            AS cancelled_in
    FROM silver_cards WHERE opened_on <= DATE '2026-12-31'
), stock AS (
    SELECT strftime(day, '%Y-%m') AS month, product,
        count(*) FILTER (issued_in < day AND (cancelled_in < day) IS NOT TRUE) AS opening_cards,
        count(*) FILTER (issued_in = day) AS issued, count(*) FILTER (cancelled_in = day) AS cancelled
    FROM (SELECT *, unnest(generate_series(DATE '2020-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS day FROM held)
    GROUP BY ALL
), bills AS (
    SELECT month, product, count(*) AS statements, count(*) FILTER (paid >= billed) AS paid_in_full,
        sum(billed) AS billed, sum(CASE WHEN paid > billed THEN billed WHEN paid > 0 THEN paid ELSE 0 END) AS paid
    FROM silver_card_statements JOIN held USING (card_id) WHERE billed > 0 GROUP BY ALL
)
SELECT s.*, opening_cards + issued - cancelled AS closing_cards,
    round((cancelled / nullif(opening_cards + issued, 0))::DECIMAL(28, 12), 4) AS cancellation_rate,
    coalesce(statements, 0) AS statements, coalesce(paid_in_full, 0) AS paid_in_full, coalesce(billed, 0) AS billed,
    coalesce(paid, 0) AS paid, round((paid / billed)::DECIMAL(28, 12), 4) AS paid_share
FROM stock s LEFT JOIN bills b ON b.month = s.month AND b.product IS NOT DISTINCT FROM s.product
