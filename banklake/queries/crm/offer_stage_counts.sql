SELECT offer_id, count(entry_no) AS interactions, count(*) FILTER (stage_order = 1) AS dispatches,
    count(*) FILTER (stage_order = 2) AS deliveries, count(*) FILTER (stage_order = 3) AS opens,
    count(*) FILTER (stage_order = 4) AS click_throughs, count(*) FILTER (stage_order = 5) AS replies
FROM crm_offers LEFT JOIN crm_interaction_log USING (offer_id) GROUP BY ALL
