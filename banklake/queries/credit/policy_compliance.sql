WITH priced AS (
    SELECT proposal_id, policy_code, engine_score, term, amount, coalesce(income, 0) AS income,
        greatest(p.rate::DOUBLE, 0.0001) AS r,
        amount::DOUBLE * r / (1 - pow(1 + r, -term)) AS instalment
    FROM pricing_adherence JOIN silver_proposals p USING (proposal_id) LEFT JOIN silver_customers USING (customer_id)
    WHERE status = 'APROVADA' AND amount > 0 AND term > 0 AND p.rate IS NOT NULL
)
SELECT proposal_id, policy_code, instalment, coalesce(instalment / nullif(income, 0), 9.99) AS commitment,
    (engine_score < score_min) IS TRUE AS score_too_low, (income < income_min) IS TRUE AS income_too_low,
    (term > term_max) IS TRUE AS term_too_long, (amount > amount_max) IS TRUE AS amount_too_high,
    (commitment > commitment_max) IS TRUE AS over_committed,
    NOT (score_too_low OR income_too_low OR term_too_long OR amount_too_high OR over_committed) AS is_compliant
FROM priced JOIN bank_catalog ON code = policy_code
