SELECT 'bank_kpi_rows' AS check_name, count(*) AS qty FROM executive_bank_kpis
UNION ALL SELECT 'customer_view_rows', count(*) FROM executive_customer_view
UNION ALL SELECT 'dashboard_rows', count(*) FROM executive_dashboard
UNION ALL SELECT 'product_kpi_rows', count(*) FROM executive_product_kpis
UNION ALL SELECT 'risk_kpi_rows', count(*) FROM executive_risk_kpis
UNION ALL SELECT 'high_risk', count(*) FROM executive_customer_view WHERE risk_class = 'ALTO_RISCO'
UNION ALL SELECT 'critical_churn', count(*) FROM executive_customer_view WHERE churn_band = 'CHURN_CRITICO'
UNION ALL SELECT 'multi_product', count(*) FROM executive_customer_view WHERE profile = 'MULTIPRODUTO'
