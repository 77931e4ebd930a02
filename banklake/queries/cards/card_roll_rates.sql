WITH months AS (
    SELECT card_id, month, (month || '-01')::DATE AS first_day, coalesce(sum(billed), 0) AS billed,
        CASE WHEN max(days_past_due) > 90 THEN 'NPL_90_PLUS' WHEN max(days_past_due) > 60 THEN 'ATRASO_61_90'
             WHEN max(days_past_due) > 30 THEN 'ATRASO_31_60' WHEN max(days_past_due) > 0 THEN 'ATRASO_1_30'
             ELSE 'ADIMPLENTE' END AS bucket
    FROM silver_card_statements WHERE month IS NOT NULL GROUP BY 1, 2
), moves AS (
    SELECT a.month, a.bucket AS from_bucket, b.bucket AS to_bucket, count(*) AS cards, sum(a.billed) AS billed
    FROM months a JOIN months b ON a.card_id = b.card_id AND b.first_day = a.first_day + INTERVAL 1 MONTH
    GROUP BY 1, 2, 3
)
SELECT *, round((cards / sum(cards) OVER (PARTITION BY month, from_bucket))::DECIMAL(28, 12), 4) AS roll_rate
FROM moves
