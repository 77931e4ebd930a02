SELECT month, product, count(*) AS contracts, sum(outstanding) AS outstanding, sum(overdue) AS overdue,
    sum(if(days_past_due > 90, outstanding, 0)) AS npl_outstanding,
    round((npl_outstanding / sum(outstanding))::DECIMAL(28, 12), 4) AS npl_share
FROM loan_book_history GROUP BY month, product
