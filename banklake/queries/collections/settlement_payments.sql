SELECT contract_id, customer_id, generate_subscripts(contact.settlement.payments, 1)::INTEGER AS entry_no,
    unnest(contact.settlement.payments, recursive := true)
FROM first_settlements JOIN collection_attempts USING (contract_id, customer_id, attempt_no)
