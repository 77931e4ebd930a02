SELECT proposal_id, c.code AS policy_code, who.segment, rate, rate_min, rate_max,
    CASE WHEN rate_min IS NULL THEN 'SEM_POLITICA' WHEN rate < rate_min THEN 'ABAIXO_POLITICA'
         WHEN (rate > rate_max) IS NOT TRUE THEN 'DENTRO_POLITICA' ELSE 'ACIMA_POLITICA' END AS adherence
FROM silver_proposals p
LEFT JOIN customer_profile who USING (customer_id)
LEFT JOIN (FROM bank_catalog WHERE kind = 'POLICY' AND is_active) c
    ON upper(trim(c.product, ' ')) = p.product AND upper(trim(c.segment, ' ')) = who.segment
    AND upper(trim(c.rating, ' ')) = p.engine_rating AND valid_from <= proposed_on AND proposed_on <= valid_to
