SELECT offer_id, campaign_code, customer_id, c.product, who.rating, deliveries > 0 AS is_delivered,
    opens > 0 AS is_opened,
    click_throughs > 0 AS is_clicked, replies > 0 AS is_replied,
    CASE WHEN NOT (is_replied OR is_clicked) THEN 0.025 WHEN who.rating IN ('A', 'B') THEN if(is_replied, 0.32, 0.22)
         ELSE if(is_replied, 0.18, 0.11) END AS expected_conversion,
    conversion IS NOT NULL AS is_converted, coalesce(conversion.revenue, 0) AS revenue,
    CASE WHEN conversion IS NULL THEN NULL
        WHEN c.product IN ('CREDITO_PESSOAL', 'CONSIGNADO', 'REFINANCIAMENTO') THEN 'PROPOSTA_CREDITO'
         ELSE coalesce(MAP {'CARTAO_CREDITO': 'CARTAO_ATIVADO', 'PORTABILIDADE': 'PORTABILIDADE_SOLICITADA',
                            'INVESTIMENTOS': 'APORTE_INICIAL'}[c.product], 'CONVERSAO_PRODUTO') END AS conversion_type
FROM crm_offers JOIN offer_stage_counts USING (offer_id) LEFT JOIN customer_profile who USING (customer_id)
JOIN bank_catalog c ON c.kind = 'CAMPAIGN' AND c.code = campaign_code
