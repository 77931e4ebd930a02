SELECT month, count(DISTINCT card_id) AS cards, count(*) AS statements, coalesce(sum(billed), 0) AS billed,
    coalesce(sum(paid), 0) AS paid, count(*) FILTER (days_past_due > 0) AS late_statements,
    coalesce(sum(billed) FILTER (days_past_due > 0), 0) AS overdue_billed,
    count(*) FILTER (is_revolving) AS revolving_uses,
    count(*) FILTER (is_minimum_payment) AS minimum_payments,
    round((coalesce(sum(days_past_due), 0) / count(*))::DECIMAL(28, 8), 2) AS avg_days_past_due
FROM silver_card_statements WHERE NOT card_orphan GROUP BY ALL
