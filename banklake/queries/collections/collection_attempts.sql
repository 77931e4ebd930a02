SELECT contract_id, customer_id, days_past_due, generate_subscripts(contacts, 1)::INTEGER AS attempt_no,
    unnest(contacts) AS contact
FROM loan_contracts
