WITH rounded AS (
    SELECT *, TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2))::DECIMAL(30, 2) AS a,
        TRY_CAST(paid::VARCHAR AS DECIMAL(18, 2))::DECIMAL(30, 2) AS p
    FROM loan_instalments
)
SELECT instalment_id, contract_id, customer_id, instalment_no, due_on, paid_on, strftime(due_on, '%Y-%m') AS due_month,
    strftime(paid_on, '%Y-%m') AS paid_month, a AS amount, p AS paid, days_past_due, upper(trim(status, ' ')) AS status,
    (2 * p > 3 * a) IS TRUE AS is_overpaid, (paid_on < due_on - 60) IS TRUE AS paid_too_early,
    contract_id NOT IN (SELECT contract_id FROM loan_contracts) AS contract_orphan,
    customer_id NOT IN (SELECT customer_id FROM silver_customers) AS customer_orphan
FROM rounded
