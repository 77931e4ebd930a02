WITH counted AS (
    SELECT contract_id, due_on, amount, coalesce(paid_on, if(paid > 0, due_on, NULL)) AS payment_day
    FROM silver_instalments WHERE instalment_no IS NOT NULL AND due_on IS NOT NULL AND amount > 0
    QUALIFY instalment_id = min(instalment_id) OVER (PARTITION BY contract_id, instalment_no)
), month_ends AS (
    SELECT last_day(unnest(generate_series(DATE '2020-01-01', DATE '2026-12-01', INTERVAL 1 MONTH))) AS day
), figures AS (
    SELECT contract_id, strftime(day, '%Y-%m') AS month, customer_id, product, count(*) AS open_instalments,
        sum(i.amount) AS outstanding, sum(if(due_on < day, i.amount, 0)) AS overdue,
        greatest(day - min(due_on), 0) AS days_past_due
    FROM silver_contracts JOIN counted i USING (contract_id)
    JOIN month_ends ON day >= signed_on AND day < coalesce(payment_day, DATE '9999-12-31')
    WHERE signed_on >= DATE '2020-01-01' AND NOT customer_orphan AND NOT dates_inconsistent
    GROUP BY contract_id, day, customer_id, product
)
SELECT *, CASE WHEN days_past_due = 0 THEN 'ADIMPLENTE' WHEN days_past_due <= 30 THEN 'ATRASO_1_30'
    WHEN days_past_due <= 60 THEN 'ATRASO_31_60' WHEN days_past_due <= 90 THEN 'ATRASO_61_90'
    ELSE 'NPL_90_PLUS' END AS dpd_bucket
FROM figures
