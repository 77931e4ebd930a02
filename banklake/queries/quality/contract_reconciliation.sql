WITH paired AS (
    SELECT c.contract_id, c.status AS contract_status, signed_on, i.* EXCLUDE (contract_id)
    FROM silver_contracts c JOIN silver_instalments i USING (contract_id)
), numbers AS (
    SELECT contract_id, unnest(generate_series(1, term)) AS instalment_no
        FROM silver_contracts SEMI JOIN paired USING (contract_id)
), found(contract_id, issue, n) AS (
    SELECT contract_id, 'NO_INSTALMENTS', 1 FROM silver_contracts ANTI JOIN paired USING (contract_id)
    UNION ALL SELECT contract_id, 'NO_CONTRACT', 1 FROM silver_instalments WHERE contract_orphan
    UNION ALL SELECT contract_id, 'DUPLICATE_NUMBER', count(instalment_no) - count(DISTINCT instalment_no) FROM paired
        GROUP BY ALL
    UNION ALL SELECT contract_id, 'MISSING_NUMBER', 1 FROM numbers ANTI JOIN paired USING (contract_id, instalment_no)
    UNION ALL SELECT contract_id, 'STATUS_CONFLICT', 1 FROM paired GROUP BY contract_id, contract_status
        HAVING (contract_status = 'QUITADO' AND bool_or(status IN ('ABERTA', 'EM_ATRASO')))
            OR (contract_status = 'INADIMPLENTE' AND bool_or(status = 'EM_ATRASO') IS NOT TRUE)
    UNION ALL SELECT contract_id, 'BAD_DATES', 1 FROM paired WHERE least(due_on, paid_on) < signed_on OR paid_too_early
    UNION ALL SELECT contract_id, 'BAD_DATES', 1 FROM silver_contracts WHERE dates_inconsistent
)
SELECT contract_id, issue, sum(n)::BIGINT AS findings FROM found GROUP BY ALL HAVING sum(n) > 0
