WITH loans AS (
    SELECT date_trunc('month', signed_on)::DATE AS signed,
        CASE WHEN bad_on IS NOT NULL THEN greatest(date_diff('month', signed, date_trunc('month', bad_on)),
            0) END AS bad_age
    FROM loan_contracts
    LEFT JOIN (SELECT contract_id, min(due_on) AS bad_on FROM loan_instalments WHERE days_past_due > 90
        GROUP BY ALL) USING (contract_id)
    WHERE year(signed_on) BETWEEN 2020 AND 2026
), months AS (SELECT *, unnest(generate_series(0,
date_diff('month', signed, DATE '2026-12-01')))::INTEGER AS months_on_book FROM loans)
SELECT strftime(signed, '%Y-%m') AS cohort, months_on_book, count(*) AS contracts,
    count(*) FILTER (bad_age = months_on_book) AS newly_bad,
    count(*) FILTER (bad_age <= months_on_book) AS cumulative_bad,
    round((cumulative_bad / contracts)::DECIMAL(28, 12), 4) AS bad_rate
FROM months GROUP BY signed, months_on_book
