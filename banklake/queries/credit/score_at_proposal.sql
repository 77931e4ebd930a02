WITH known AS (
    SELECT proposal_id, f.* FROM loan_proposals p JOIN customer_feeds f ON f.customer_id = p.customer_id
        AND as_of <= proposed_on
    WHERE (feed = 'SCORE' AND credit_score IS NOT NULL) OR (feed = 'SEGMENT' AND (valid_to < proposed_on) IS NOT TRUE)
    QUALIFY row_number() OVER (PARTITION BY proposal_id, feed ORDER BY as_of DESC, record_id DESC) = 1
)
SELECT proposal_id, p.customer_id, s.credit_score AS score_then, (proposed_on - s.as_of)::INTEGER AS score_age_days,
    engine_score - s.credit_score AS engine_gap, upper(trim(g.segment, ' ')) AS segment_then
FROM loan_proposals p
LEFT JOIN (FROM known WHERE feed = 'SCORE') s USING (proposal_id)
LEFT JOIN (FROM known WHERE feed = 'SEGMENT') g USING (proposal_id)
