SELECT 'campaigns' AS check_name, count(*) AS qty FROM bank_catalog WHERE kind = 'CAMPAIGN'
UNION ALL SELECT 'offers', count(*) FROM crm_offers
UNION ALL SELECT 'offers_sent', count(*) FROM crm_offers WHERE is_sent
UNION ALL SELECT 'interactions', count(*) FROM crm_interaction_log
UNION ALL SELECT 'conversions', count(*) FROM crm_offers WHERE conversion IS NOT NULL
UNION ALL SELECT 'customers_reached', count(DISTINCT customer_id) FROM crm_offers
UNION ALL SELECT 'customers_converted', count(DISTINCT customer_id) FROM crm_offers WHERE conversion IS NOT NULL
UNION ALL SELECT 'mart_rows', count(*) FROM crm_offer_mart
UNION ALL SELECT 'view_rows', count(*) FROM silver_customers
