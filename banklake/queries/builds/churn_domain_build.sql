SELECT 'feature_rows' AS check_name, count(*) AS qty FROM churn_points
UNION ALL SELECT 'mart_rows', count(*) FROM churn_mart
UNION ALL SELECT 'view_rows', count(*) FROM silver_customers
UNION ALL SELECT 'at_risk', count(*) FROM churn_mart WHERE churn_risk
UNION ALL SELECT 'critical', count(*) FROM churn_mart WHERE churn_critical
UNION ALL SELECT 'no_transaction_180', count(*) FROM customer_360 WHERE days_since_transaction > 180
UNION ALL SELECT 'no_login_180', count(*) FROM customer_360 WHERE days_since_login > 180
UNION ALL SELECT 'broken_settlement', count(*) FROM customer_360 WHERE broken_settlements > 0
UNION ALL SELECT 'digital_friction', count(*) FROM customer_360
    WHERE digital_cluster IN ('FRICCAO_DIGITAL', 'ABANDONO_RECORRENTE')
