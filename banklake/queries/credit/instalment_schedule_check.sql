WITH plan AS (
    SELECT contract_id, first_due_on, rate::DOUBLE AS rate, greatest(rate::DOUBLE, 0.0001) AS r,
        amount::DOUBLE * r / (1 - pow(1 + r, -term)) AS expected_amount,
        unnest(generate_series(1, term))::INTEGER AS instalment_no
    FROM silver_contracts WHERE amount IS NOT NULL AND rate IS NOT NULL AND first_due_on IS NOT NULL AND term >= 1
), dated AS (SELECT *, (first_due_on + to_months(instalment_no - 1))::DATE AS expected_due_on FROM plan)
SELECT contract_id, instalment_no, expected_due_on, expected_amount, expected_amount * rate AS expected_interest,
    count(instalment_id) AS booked,
    CASE WHEN booked = 0 THEN 'MISSING' WHEN booked > 1 THEN 'DUPLICATE'
         WHEN bool_or(due_on = expected_due_on) IS NOT TRUE THEN 'WRONG_DATE'
         WHEN bool_or(abs(amount - expected_amount) <= 0.015) IS NOT TRUE THEN 'WRONG_AMOUNT' ELSE 'OK' END AS finding
FROM dated LEFT JOIN silver_instalments USING (contract_id, instalment_no)
GROUP BY contract_id, instalment_no, expected_due_on, expected_amount, rate
