SELECT offer_id, campaign_code, customer_id, conversion.converted_on, coalesce(conversion.revenue, 0) AS revenue,
    strftime(conversion.converted_on, '%Y-%m') AS month
FROM crm_offers WHERE conversion IS NOT NULL
