WITH limits AS (
    SELECT card_id, entry.as_of, max(entry.total_limit) AS total_limit
    FROM (SELECT holding_id AS card_id, unnest(limit_history) AS entry FROM holdings WHERE kind = 'CARD')
    WHERE entry.as_of IS NOT NULL AND entry.total_limit IS NOT NULL GROUP BY ALL
), reviews AS (
    SELECT *, lag(total_limit) OVER (PARTITION BY card_id ORDER BY as_of) AS before FROM limits
        QUALIFY before IS NOT NULL
)
SELECT CASE WHEN total_limit = before THEN 'SAME' WHEN total_limit > before THEN 'UP' ELSE 'DOWN' END AS direction,
    CASE WHEN raw.closed_on > as_of THEN 'AFTER' ELSE 'BEFORE' END AS phase,
    count(DISTINCT (r.card_id, as_of)) AS reviews, count(*) AS statements,
    round(avg(s.billed)::DECIMAL(28, 8), 2) AS avg_billed,
    round((count(*) FILTER (s.days_past_due > 0) / count(*))::DECIMAL(28, 12), 4) AS late_share,
    round((count(*) FILTER (is_revolving) / count(*))::DECIMAL(28, 12), 4) AS revolving_share,
    round((count(*) FILTER (is_minimum_payment) / count(*))::DECIMAL(28, 12), 4) AS minimum_share
FROM reviews r
JOIN card_statements raw ON raw.card_id = r.card_id AND raw.closed_on BETWEEN as_of - 89 AND as_of + 90
JOIN silver_card_statements s USING (statement_id)
GROUP BY ALL
