SELECT customer_id, risk_class, churn_score, contacted_overdue
    FROM executive_customer_view JOIN customer_360 USING (customer_id)
