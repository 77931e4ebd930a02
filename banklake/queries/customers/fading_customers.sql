WITH recent AS (
    SELECT customer_id, DATE '2026-12-31' - occurred_at::DATE AS age, amount FROM latest_transactions WHERE is_valid
), signs AS (
    SELECT customer_id, segment, coalesce(sum(amount) FILTER (age BETWEEN 0 AND 89), 0) AS recent_amount,
        coalesce(sum(amount) FILTER (age BETWEEN 90 AND 179), 0) AS earlier_amount,
        count(*) FILTER (age <= 120) = 0 AS no_transaction,
        (days_since_login > 90) IS TRUE AS no_login,
        customer_id IN (SELECT customer_id FROM silver_cards WHERE status = 'CANCELADO'
                        AND closed_on BETWEEN DATE '2026-10-03' AND DATE '2026-12-31') AS card_cancelled,
        recent_amount < earlier_amount * 0.5 AS volume_halved
    FROM customer_profile LEFT JOIN recent USING (customer_id) GROUP BY customer_id, segment, days_since_login
)
SELECT *, no_transaction::INTEGER + no_login::INTEGER + card_cancelled::INTEGER + volume_halved::INTEGER AS signs
FROM signs WHERE no_transaction OR no_login OR card_cancelled OR volume_halved
