SELECT contract_id, customer_id, customer_orphan, proposal_orphan, entry_no::INTEGER AS entry_no, deal.agreed_on,
    deal.term,
    TRY_CAST(deal.balance::VARCHAR AS DECIMAL(18, 2)) AS balance,
    TRY_CAST(deal.rate::VARCHAR AS DECIMAL(18, 4)) AS rate,
    upper(trim(deal.status, ' ')) AS status
FROM (SELECT contract_id, unnest(renegotiations) AS deal, generate_subscripts(renegotiations, 1) AS entry_no
    FROM loan_contracts)
JOIN silver_contracts USING (contract_id)
