WITH terms(rating, score_min, low, high, committed) AS (
    VALUES ('A', 760, 0.012, 0.026, 0.38), ('B', 650, 0.020, 0.040, 0.32), ('C', 520, 0.035, 0.065, 0.26),
    ('D', 0, 0.060, 0.110, 0.18)
), products AS (
    SELECT *, unnest(['EMPRESTIMO_PESSOAL', 'CONSIGNADO_PRIVADO', 'CONSIGNADO_PUBLICO', 'CONSIGNADO_INSS',
        'REFINANCIAMENTO', 'ANTECIPACAO_FGTS']) AS product FROM terms
), grid AS (
    SELECT product, unnest(['VAREJO', 'RENDA_MEDIA', 'ALTA_RENDA', 'DIGITAL', 'CONSIGNADO', 'UNIVERSITARIO',
        'EMPREENDEDOR', 'INVESTIDOR']) AS segment, rating, score_min,
        round(low * if(product LIKE 'CONSIGNADO%', 0.55, 1), 4) AS rate_min,
        round(high * if(product LIKE 'CONSIGNADO%', 0.70, 1), 4) AS rate_max,
        committed + if(product LIKE 'CONSIGNADO%', 0.05, 0) AS commitment_max,
        if(product LIKE 'CONSIGNADO%', 96, 72) AS term_max
    FROM products
), offered AS (
    SELECT proposal_id, product, segment, engine_rating AS rating, rate
        FROM silver_proposals JOIN customer_profile USING (customer_id)
)
SELECT product, segment, rating, score_min, rate_min, rate_max, commitment_max, term_max,
    count(proposal_id) AS proposals,
    count(*) FILTER (rate NOT BETWEEN rate_min AND rate_max) AS outside_band
FROM grid LEFT JOIN offered USING (product, segment, rating) GROUP BY ALL
