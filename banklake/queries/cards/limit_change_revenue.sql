WITH limits AS (
    SELECT holding_id AS card_id, customer_id, revolving_rate, entry.as_of, max(entry.total_limit) AS total_limit
    FROM (SELECT *, unnest(limit_history) AS entry FROM holdings WHERE kind = 'CARD')
    WHERE entry.as_of IS NOT NULL AND entry.total_limit IS NOT NULL GROUP BY ALL
), reviews AS (
    SELECT *, lag(total_limit) OVER (PARTITION BY card_id ORDER BY as_of) AS before FROM limits
    QUALIFY before IS NOT NULL AND as_of <= DATE '2026-10-02'
), windows AS (
    SELECT *,
        CASE WHEN total_limit = before THEN 'SAME' WHEN total_limit > before THEN 'UP' ELSE 'DOWN' END AS direction,
        as_of + if(phase = 'BEFORE', 0, 90) AS last_day, if(phase = 'BEFORE', before, total_limit) AS granted
    FROM (SELECT *, unnest(['BEFORE', 'AFTER']) AS phase FROM reviews)
), billing AS (
    SELECT direction, phase, count(*) AS statements,
        sum((s.billed::DOUBLE - s.paid) * revolving_rate)
            FILTER (is_revolving AND NOT isnan(revolving_rate)) AS interest,
        sum(s.billed) FILTER (s.days_past_due > 0) AS overdue,
        avg(s.billed / granted) FILTER (granted > 0 AND NOT isnan(granted)) AS avg_limit_use
    FROM windows w
    JOIN card_statements raw ON raw.card_id = w.card_id AND raw.closed_on BETWEEN last_day - 89 AND last_day
    JOIN silver_card_statements s USING (statement_id)
    GROUP BY ALL
), spending AS (
    SELECT direction, phase, sum(amount) AS spent
    FROM windows JOIN silver_card_purchases USING (card_id)
    WHERE is_valid AND occurred_at::DATE BETWEEN last_day - 89 AND last_day GROUP BY ALL
), holders AS (
    SELECT direction, phase, count(*) AS reviews, avg((
        SELECT arg_max(credit_score, (f.as_of, record_id)) FROM customer_feeds f
        WHERE f.customer_id = w.customer_id AND feed = 'SCORE' AND credit_score IS NOT NULL AND f.as_of <= last_day
    )) AS avg_score
    FROM windows w GROUP BY direction, phase
)
SELECT direction, phase, reviews, coalesce(statements, 0) AS statements, coalesce(interest, 0) AS card_interest,
    coalesce(interest, 0) / statements AS interest_per_statement, coalesce(overdue, 0) AS overdue_billed,
    coalesce(spent, 0) AS purchased, avg_limit_use, avg_score
FROM holders LEFT JOIN billing USING (direction, phase) LEFT JOIN spending USING (direction, phase)
