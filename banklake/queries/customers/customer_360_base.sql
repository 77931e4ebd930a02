SELECT customer_id, p.segment, rating, is_active, days_since_login, age_band, income,
    (DATE '2026-12-31' - registered_on)::INTEGER AS days_registered,
    (DATE '2026-12-31' - relationship_start)::INTEGER AS days_in_relationship,
    CASE WHEN NOT is_active THEN 'INATIVO' WHEN days_since_login <= 90 THEN 'ENGAJADO'
         WHEN days_since_login <= 180 THEN 'ENGAJAMENTO_MEDIO' WHEN days_since_login > 180 THEN 'BAIXO_ENGAJAMENTO'
         ELSE 'SEM_APP' END AS engagement,
    CASE WHEN rating IN ('D', 'SEM_SCORE') THEN 'RISCO/SEM_SCORE' WHEN rating <> 'C'
        AND income >= 6000 THEN 'ALTO_POTENCIAL'
         WHEN income >= 3000 THEN 'MEDIO_POTENCIAL' ELSE 'BAIXO_POTENCIAL' END AS credit_potential
FROM customer_profile p JOIN silver_customers USING (customer_id) JOIN bank_customers USING (customer_id)
