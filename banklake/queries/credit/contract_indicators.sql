SELECT c.contract_id, who.segment, who.rating, (p.status = 'APROVADA') IS TRUE AS is_approved,
    (c.status = 'ATIVO' AND c.balance > 0) IS TRUE AS in_active_book,
    (c.status = 'RENEGOCIADO' OR c.product = 'REFINANCIAMENTO' OR prior_contracts > 0) IS TRUE AS is_renewal,
    (in_active_book AND (c.days_past_due <> 0) IS NOT TRUE AND who.is_active AND who.credit_score > 649
        AND (p.commitment > 0.35) IS NOT TRUE) IS TRUE AS renewal_eligible,
    greatest(c.days_past_due, overdue_instalments) > 0 AS is_delinquent,
    dpd_bucket = 'NPL_90_PLUS' OR worst_instalment_dpd > 90 AS is_npl
FROM silver_contracts c JOIN contract_mart USING (contract_id)
LEFT JOIN silver_proposals p ON p.proposal_id = c.proposal_id
LEFT JOIN customer_profile who ON who.customer_id = c.customer_id
