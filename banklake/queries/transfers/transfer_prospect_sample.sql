WITH drawn AS (
    SELECT *, ('0x' || md5(contract_id || '|transfer')[:8])::BIGINT / 4294967296 AS draw
    FROM loan_contracts SEMI JOIN silver_customers USING (customer_id)
    WHERE upper(trim(status, ' ')) IN ('ATIVO', 'RENEGOCIADO') AND balance > 1000 AND rate > 0
        AND NOT (isnan(balance) OR isnan(rate))
)
SELECT row_number() OVER (ORDER BY draw, contract_id) AS sample_no, contract_id, customer_id,
    TRY_CAST(balance::VARCHAR AS DECIMAL(18, 2)) AS balance
FROM drawn WHERE draw < 0.42 QUALIFY sample_no <= 120000
