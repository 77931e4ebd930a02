WITH plan AS (
    SELECT *, unnest(generate_series(1, instalments))::INTEGER AS instalment_no FROM first_settlements
), paid AS (
    SELECT contract_id, attempt_no, p.instalment_no, sum(p.amount) AS received
    FROM (SELECT contract_id, attempt_no, unnest(contact.settlement.payments) AS p FROM collection_attempts)
    WHERE p.status = 'EFETIVADO' GROUP BY ALL
)
SELECT contract_id, instalment_no, (first_due_on + to_months(instalment_no - 1))::DATE AS due_on,
    instalment_amount AS amount_due,
    instalment_no <= CASE status WHEN 'CUMPRIDO' THEN instalments
    WHEN 'EM_ABERTO' THEN greatest(instalments * 45 // 100, 1)
                     WHEN 'QUEBRADO' THEN 1 ELSE 0 END AS payment_expected,
    coalesce(received, 0) AS received
FROM plan LEFT JOIN paid USING (contract_id, attempt_no, instalment_no)
