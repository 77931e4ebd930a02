SELECT statement_id, card_id, customer_id, card_orphan, customer_orphan, entry_no::INTEGER AS entry_no, payment.paid_on,
    strftime(payment.paid_on, '%Y-%m') AS month, TRY_CAST(payment.amount::VARCHAR AS DECIMAL(18, 2)) AS amount,
    upper(trim(payment.channel, ' ')) AS channel, upper(trim(payment.status, ' ')) AS status
FROM (SELECT statement_id, unnest(payments) AS payment, generate_subscripts(payments, 1) AS entry_no
    FROM card_statements)
JOIN silver_card_statements USING (statement_id)
