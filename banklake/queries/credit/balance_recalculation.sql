WITH aged AS (
    SELECT *, least(greatest((DATE '2026-12-31' - signed_on) // 30, 0), term)::INTEGER AS months_elapsed,
        greatest((amount * 100)::HUGEINT * (term - months_elapsed), 0) AS cent_months,
        (((2 * cent_months + term) // (2 * term))::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2) AS expected_balance
    FROM silver_contracts WHERE amount IS NOT NULL AND signed_on IS NOT NULL AND term >= 1
)
SELECT contract_id, months_elapsed, expected_balance, balance - expected_balance AS balance_gap,
    CASE WHEN expected_balance <= 50 THEN 'QUITADO' WHEN days_past_due > 89 THEN 'INADIMPLENTE'
        ELSE 'ATIVO' END AS expected_status,
    CASE WHEN status IN ('RENEGOCIADO', 'CANCELADO') THEN 'ATIVO' ELSE status END IS DISTINCT
        FROM expected_status AS status_differs
FROM aged
