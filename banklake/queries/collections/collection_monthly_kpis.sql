WITH marked AS (
    SELECT m.*, settlement_no, row_number() OVER (PARTITION BY month, portfolio, channel, approach,
        contract_id) = 1 AS once
    FROM collection_mart m LEFT JOIN first_settlements USING (contract_id, attempt_no)
)
SELECT month, portfolio, channel, approach, count(*) AS contacts, count(DISTINCT customer_id) AS customers,
    count(DISTINCT contract_id) AS contracts, count(*) FILTER (contact_status = 'REALIZADO') AS reached,
    count(*) FILTER (contact_status = 'SEM_CONTATO') AS unreached, count(*) FILTER (is_negotiation) AS negotiations,
    round((negotiations / contacts)::DECIMAL(28, 12), 4) AS success_rate, sum(overdue_amount) AS contacted_overdue,
    sum(overdue_amount) FILTER (once) AS distinct_overdue, count(settlement_no) AS settlements,
    sum(recovered) AS recovered
FROM marked GROUP BY 1, 2, 3, 4
