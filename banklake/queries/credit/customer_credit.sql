WITH signed AS (
    SELECT customer_id, count(*) AS contracts, sum(amount) AS contracted, sum(balance) AS loan_balance,
        round(avg(rate)::DECIMAL(28, 12), 4) AS avg_rate, max(days_past_due) AS worst_dpd,
        sum(balance) FILTER (dpd_bucket = 'NPL_90_PLUS') AS npl_balance,
        count(*) FILTER (status = 'RENEGOCIADO') AS renegotiated,
        max(signed_on) AS last_signed_on
    FROM silver_contracts WHERE NOT customer_orphan GROUP BY ALL
), booked AS (
    SELECT customer_id, count(*) AS instalments,
        count(*) FILTER (status IN ('EM_ATRASO', 'PAGA_EM_ATRASO')) AS late_instalments,
        sum(amount) FILTER (status = 'EM_ATRASO') AS overdue_amount
    FROM silver_instalments WHERE NOT customer_orphan GROUP BY ALL
), filled AS (
    SELECT customer_id, last_signed_on, coalesce(COLUMNS(* EXCLUDE (customer_id, last_signed_on)), 0)
    FROM (FROM signed FULL JOIN booked USING (customer_id))
)
SELECT customer_id, contracts, contracted, loan_balance, avg_rate, worst_dpd, npl_balance, renegotiated, last_signed_on,
    instalments, late_instalments, overdue_amount,
    CASE WHEN contracts = 0 THEN 'SEM_CREDITO' WHEN worst_dpd > 89 THEN 'RISCO_ALTO_CREDITO'
        WHEN worst_dpd > 29 THEN 'RISCO_MEDIO_CREDITO'
         WHEN worst_dpd = 0 AND contracts > 2 THEN 'BOM_TOMADOR' ELSE 'RISCO_BAIXO_CREDITO' END AS credit_cluster,
    worst_dpd > 89 OR npl_balance > 0 AS credit_risk
FROM filled
