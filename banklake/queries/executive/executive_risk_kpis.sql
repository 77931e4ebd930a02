SELECT risk_class, churn_band, collection_cluster, digital_cluster, crm_cluster, count(*) AS customers,
    round(avg(credit_score)::DECIMAL(28, 8), 2) AS avg_credit_score,
    round(avg(churn_score)::DECIMAL(28, 8), 2) AS avg_churn_score,
    sum(v.loan_balance) AS loan_balance, sum(v.npl_balance) AS npl_balance, sum(purchased) AS purchased,
    sum(v.recovered) AS recovered
FROM customer_360 v JOIN executive_customer_view USING (customer_id) GROUP BY ALL
