SELECT 'raw_customers' AS check_name, count(*) AS qty FROM bank_customers
UNION ALL SELECT 'raw_app', count(*) FROM customer_feeds WHERE feed = 'APP'
UNION ALL SELECT 'raw_address', count(*) FROM customer_feeds WHERE feed = 'ADDRESS'
UNION ALL SELECT 'raw_contact', count(*) FROM customer_feeds WHERE feed = 'CONTACT'
UNION ALL SELECT 'raw_score', count(*) FROM customer_feeds WHERE feed = 'SCORE'
UNION ALL SELECT 'raw_segment', count(*) FROM customer_feeds WHERE feed = 'SEGMENT'
UNION ALL SELECT 'customers', count(*) FROM silver_customers
UNION ALL SELECT 'income_missing', count(*) FROM silver_customers WHERE income_band = 'NAO_INFORMADO'
UNION ALL SELECT 'income_not_positive', count(*) FROM silver_customers WHERE income_band = 'SEM_RENDA'
UNION ALL SELECT 'income_outlier', count(*) FROM silver_customers WHERE income_band = 'OUTLIER'
UNION ALL SELECT 'no_birth_date', count(*) FROM silver_customers WHERE birth_date IS NULL
UNION ALL SELECT 'no_score', count(*) FROM customer_profile WHERE credit_score IS NULL
UNION ALL SELECT 'no_state', count(*) FROM customer_profile WHERE state IS NULL
UNION ALL SELECT 'no_app', count(*) FROM customer_profile WHERE app_status = 'SEM_APP'
UNION ALL SELECT 'active', count(*) FROM customer_profile WHERE is_active
UNION ALL SELECT 'inactive', count(*) FROM customer_profile WHERE NOT is_active
