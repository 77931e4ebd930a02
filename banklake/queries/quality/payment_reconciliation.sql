WITH documents(source, document_id, customer_id, booked) AS (
    SELECT 'STATEMENT', statement_id, customer_id, coalesce(paid, 0) FROM silver_card_statements
    UNION ALL SELECT 'INSTALMENT', instalment_id, customer_id, coalesce(paid, 0) FROM silver_instalments
), paid(source, document_id, amount, status) AS (
    SELECT 'STATEMENT', statement_id, amount, status FROM statement_payments
    UNION ALL SELECT 'INSTALMENT', instalment_id, amount, status FROM instalment_payments
)
SELECT source, document_id, customer_id, booked, coalesce(sum(amount) FILTER (status = 'EFETIVADO'), 0) AS received,
    count(paid.document_id) AS entries, received - booked AS difference
FROM documents LEFT JOIN paid USING (source, document_id) GROUP BY 1, 2, 3, 4 HAVING difference <> 0
