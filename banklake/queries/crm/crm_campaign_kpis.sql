WITH sums AS (
    SELECT code AS campaign_code, cost, count(offer_id) AS offers, count(*) FILTER (is_sent) AS offers_sent,
        count(DISTINCT customer_id) AS customers,
        coalesce(sum(COLUMNS('^(dispatches|deliveries|opens|click_throughs|replies)$')), 0)::BIGINT AS '\1',
        count(conversion) AS conversions, coalesce(sum(conversion.revenue), 0) AS revenue
    FROM bank_catalog LEFT JOIN (FROM crm_offers JOIN offer_stage_counts USING (offer_id)) ON campaign_code = code
    WHERE kind = 'CAMPAIGN' GROUP BY code, cost
)
SELECT *, round((deliveries / nullif(dispatches, 0))::DECIMAL(28, 12), 4) AS delivery_rate,
    round((opens / nullif(deliveries, 0))::DECIMAL(28, 12), 4) AS open_rate,
    round((click_throughs / nullif(opens, 0))::DECIMAL(28, 12), 4) AS click_rate,
    round((conversions / nullif(offers_sent, 0))::DECIMAL(28, 12), 4) AS conversion_rate,
    round(((revenue - cost) / nullif(cost, 0))::DECIMAL(28, 12), 4) AS roi
FROM sums
