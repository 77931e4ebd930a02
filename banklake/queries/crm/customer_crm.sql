WITH sums AS (
    SELECT customer_id, count(*) AS offers, count(*) FILTER (is_sent) AS offers_sent,
        count(DISTINCT campaign_code) AS campaigns,
        max(offered_on) AS last_offered_on, sum(s.interactions)::BIGINT AS interactions, sum(opens)::BIGINT AS opens,
        sum(click_throughs)::BIGINT AS click_throughs, sum(replies)::BIGINT AS replies,
        count(conversion) AS conversions,
        coalesce(sum(conversion.revenue), 0) AS crm_revenue
    FROM crm_offers JOIN offer_stage_counts s USING (offer_id) GROUP BY ALL
)
SELECT *, ['CONVERTIDO', 'RESPONSIVO', 'INTERESSADO', 'ABRIU_SEM_ACAO', 'IMPACTADO_SEM_ENGAJAMENTO', 'SEM_CRM'][
    list_position([conversions > 0, replies > 0, click_throughs > 0, opens > 0, offers_sent > 0, true],
    true)] AS crm_cluster
FROM sums
