WITH reached AS (
    SELECT campaign_code, customer_id, least(count(conversion), 1) AS converted
    FROM crm_offers WHERE is_sent GROUP BY 1, 2
)
SELECT campaign_code, count(propensity) AS eligible,
    count(converted) FILTER (propensity IS NOT NULL) AS sent_inside,
    count(converted) FILTER (propensity IS NULL) AS sent_outside,
    round((sent_inside / nullif(eligible, 0))::DECIMAL(28, 12), 4) AS coverage,
    round((avg(converted) FILTER (propensity IS NOT NULL))::DECIMAL(28, 12), 4) AS conversion_inside,
    round((avg(converted) FILTER (propensity IS NULL))::DECIMAL(28, 12), 4) AS conversion_outside
FROM campaign_audiences FULL JOIN reached USING (campaign_code, customer_id) GROUP BY 1
