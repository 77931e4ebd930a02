SELECT month, m.segment, churn_band, retention_action, count(*) AS customers, count(*) FILTER (churn_risk) AS at_risk,
    count(*) FILTER (churn_critical) AS critical, round(avg(churn_score)::DECIMAL(28, 8), 2) AS avg_churn_score,
    round(avg(credit_score)::DECIMAL(28, 8), 2) AS avg_credit_score,
    round(avg(income)::DECIMAL(28, 8), 2) AS avg_income,
    sum(loan_balance) AS loan_balance, sum(transacted) AS transacted, sum(contacted_overdue) AS contacted_overdue
FROM churn_mart m JOIN customer_360 USING (customer_id) GROUP BY ALL
