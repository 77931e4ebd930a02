WITH booked AS (
    SELECT contract_id, count(*) AS instalments,
        count(*) FILTER (status IN ('PAGA', 'PAGA_EM_ATRASO')) AS paid_instalments,
        count(*) FILTER (status = 'EM_ATRASO') AS overdue_instalments,
        sum(amount) FILTER (status = 'EM_ATRASO') AS overdue_amount,
        max(coalesce(days_past_due, 0)) AS worst_instalment_dpd, sum(paid) AS total_paid
    FROM silver_instalments GROUP BY ALL
), products(product, number, family) AS (
    VALUES ('EMPRESTIMO_PESSOAL', 101, 'CREDITO_PESSOAL'), ('CONSIGNADO_PRIVADO', 201, 'CONSIGNADO'),
        ('CONSIGNADO_PUBLICO', 202, 'CONSIGNADO'), ('CONSIGNADO_INSS', 203, 'CONSIGNADO'),
        ('REFINANCIAMENTO', 301, 'RENOVACAO_REFIN'), ('ANTECIPACAO_FGTS', 401, 'FGTS')
), channels(channel, family) AS (
    VALUES ('APP', 'DIGITAL'), ('SITE', 'DIGITAL'), ('CORRESPONDENTE', 'PARCEIRO_FISICO'),
    ('AGENCIA', 'PARCEIRO_FISICO'),
        ('WHATSAPP', 'ATENDIMENTO'), ('CALL_CENTER', 'ATENDIMENTO'), ('OPEN_FINANCE', 'OPEN_FINANCE')
)
SELECT contract_id, customer_id, product, coalesce(number, 999) AS product_code,
    coalesce(products.family, 'OUTROS') AS subproduct,
    coalesce(channels.family, 'OUTROS') AS origin, (signed_on - proposed_on)::INTEGER AS days_to_sign,
    (released_on - signed_on)::INTEGER AS days_to_release,
    rank() OVER (PARTITION BY customer_id ORDER BY signed_on NULLS LAST, contract_id) - 1 AS prior_contracts,
    coalesce(instalments, 0) AS instalments, coalesce(paid_instalments, 0) AS paid_instalments,
    coalesce(overdue_instalments, 0) AS overdue_instalments, coalesce(overdue_amount, 0) AS overdue_amount,
    coalesce(worst_instalment_dpd, 0) AS worst_instalment_dpd, coalesce(total_paid, 0) AS total_paid
FROM silver_contracts LEFT JOIN booked USING (contract_id) LEFT JOIN products USING (product)
    LEFT JOIN channels USING (channel)
