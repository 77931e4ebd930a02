WITH possible AS (
    SELECT contract_id, unnest([1, 2, 3, 4, 5]) AS attempt_no, customer_id, days_past_due,
        CASE WHEN is_npl THEN 0.90 WHEN days_past_due < 30 THEN 0.42 WHEN days_past_due < 60 THEN 0.60
            ELSE 0.78 END AS chance
    FROM loan_contracts JOIN contract_indicators USING (contract_id) WHERE is_npl OR is_delinquent
)
SELECT row_number() OVER (ORDER BY customer_id, contract_id, attempt_no) AS task_no, *
FROM possible WHERE ('0x' || md5(contract_id || '|' || attempt_no || '|collect')[:8])::BIGINT / 4294967296 < chance
