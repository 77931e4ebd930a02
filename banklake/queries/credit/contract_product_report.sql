SELECT m.product, subproduct, origin, count(*) AS contracts, sum(amount) AS contracted, sum(balance) AS loan_balance,
    count(*) FILTER (i.renewal_eligible) AS renewal_eligible, count(*) FILTER (is_renewal) AS renewals,
    count(*) FILTER (is_delinquent) AS delinquent, count(*) FILTER (is_npl) AS npl
FROM silver_contracts JOIN contract_mart m USING (contract_id) JOIN contract_indicators i USING (contract_id)
    GROUP BY ALL
