WITH kept AS (
    SELECT *, count(*) OVER (PARTITION BY tax_id_hash) AS registrations
    FROM bank_customers
    WHERE tax_id_hash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tax_id_hash ORDER BY updated_on DESC NULLS LAST, customer_id DESC) = 1
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(birth_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND trim(birth_date, ' ') >= '0001' THEN TRY_CAST(trim(birth_date, ' ') AS DATE) END AS born,
        CASE WHEN regexp_full_match(trim(monthly_income, ' '), '-?[0-9]+(\.[0-9]+)?')
             THEN trim(monthly_income, ' ') END AS income_text
    FROM kept
), valued AS (
    SELECT *, coalesce(2026 - year(born), approx_age)::INTEGER AS age, income_text::DOUBLE AS earns FROM parsed
)
SELECT customer_id, tax_id_hash, registrations, trim(full_name, ' ') AS full_name, born AS birth_date, age,
    CASE WHEN age < 25 THEN '18-24' WHEN age <= 34 THEN '25-34' WHEN age <= 44 THEN '35-44'
         WHEN age <= 54 THEN '45-54' WHEN age <= 64 THEN '55-64' ELSE '65+' END AS age_band,
    CASE WHEN earns > 0 AND earns <= 250000 THEN income_text::DECIMAL(18, 2) END AS income,
    CASE WHEN earns IS NULL THEN 'NAO_INFORMADO' WHEN earns > 250000 THEN 'OUTLIER'
         WHEN earns > 20000 THEN '20K_PLUS' WHEN earns > 10000 THEN '10K_A_20K' WHEN earns > 6000 THEN '6K_A_10K'
         WHEN earns > 3000 THEN '3K_A_6K' WHEN earns > 1412 THEN '1_A_3K' WHEN earns > 0 THEN 'ATE_1_SM'
         ELSE 'SEM_RENDA' END AS income_band
FROM valued
