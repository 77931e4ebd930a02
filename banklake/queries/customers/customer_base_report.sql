WITH everyone AS (
    SELECT c.income, credit_score, c.age_band, income_band, status, p.segment, state, engagement
    FROM silver_customers c JOIN customer_profile p USING (customer_id) JOIN customer_360_base USING (customer_id)
)
SELECT dimension, label, count(*) AS customers, round(avg(income)::DECIMAL(28, 8), 2) AS avg_income,
    round(avg(credit_score)::DECIMAL(28, 8), 2) AS avg_credit_score
FROM everyone UNPIVOT INCLUDE NULLS (label FOR dimension IN (age_band, income_band, status, segment, state, engagement))
GROUP BY ALL
