WITH refused AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS of_product FROM silver_proposals WHERE status = 'REPROVADA'
)
SELECT product, refusal_reason, count(*) AS refusals, coalesce(sum(amount), 0) AS requested,
    round(avg(engine_score)::DECIMAL(28, 8), 2) AS avg_engine_score,
    round(avg(commitment)::DECIMAL(28, 12), 4) AS avg_commitment,
    round((count(*) / max(of_product))::DECIMAL(28, 12), 4) AS share_of_product
FROM refused GROUP BY 1, 2
