WITH chosen AS (
    SELECT contract_id, attempt_no, customer_id, contact.settlement AS s
    FROM collection_attempts WHERE contact.outcome_factor < 0.31 AND contact.settlement IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY contact.contacted_on NULLS LAST, attempt_no) = 1
)
SELECT row_number() OVER (ORDER BY customer_id, contract_id) AS settlement_no, contract_id, attempt_no, customer_id,
    s.agreed_on,
    s.amount, s.instalments, s.status, round((s.amount / nullif(s.instalments, 0))::DECIMAL(28, 8),
    2) AS instalment_amount,
    s.agreed_on + 7 AS first_due_on, (s.status IN ('CUMPRIDO', 'EM_ABERTO')) IS TRUE AS is_standing,
    coalesce(len(s.payments), 0) AS payments,
    coalesce(list_sum([p.amount FOR p IN s.payments IF p.status = 'EFETIVADO']), 0) AS recovered
FROM chosen
