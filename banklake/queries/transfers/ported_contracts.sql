SELECT ported_no, contract_id, d.customer_id, bank_code, m.product, paid_on, d.balance, transfer.source_rate,
    transfer.offered_rate, gain, transfer.remaining_term, cash_released
FROM transfer_decisions d JOIN transfer_mart m USING (contract_id) JOIN loan_contracts USING (contract_id)
WHERE ported_no IS NOT NULL
