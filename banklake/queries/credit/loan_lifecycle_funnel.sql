WITH loans AS (
    SELECT proposal_id, released_on, status, instalments, paid_instalments, is_npl
    FROM silver_contracts JOIN contract_mart USING (contract_id) JOIN contract_indicators USING (contract_id)
)
SELECT month, product, count(DISTINCT p.proposal_id) AS proposals,
    count(DISTINCT p.proposal_id) FILTER (p.status = 'APROVADA') AS approved,
    count(DISTINCT l.proposal_id) AS signed,
    count(DISTINCT l.proposal_id) FILTER (year(released_on) < 2027) AS released,
    count(DISTINCT l.proposal_id) FILTER (instalments >= 1) AS scheduled,
    count(DISTINCT l.proposal_id) FILTER (paid_instalments >= 1) AS repaying,
    count(DISTINCT l.proposal_id) FILTER (l.status = 'QUITADO') AS settled,
    count(DISTINCT l.proposal_id) FILTER (is_npl) AS non_performing,
    count(DISTINCT l.proposal_id) FILTER (p.status IS DISTINCT FROM 'APROVADA') AS signed_unapproved,
    round((signed / proposals)::DECIMAL(28, 12), 4) AS signing_rate
FROM silver_proposals p LEFT JOIN loans l ON l.proposal_id = p.proposal_id
WHERE NOT is_future GROUP BY 1, 2
