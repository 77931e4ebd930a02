WITH marked AS (
    SELECT m.*, settlement_no, s.status, row_number() OVER (PARTITION BY contract_id) = 1 AS once
    FROM collection_mart m LEFT JOIN first_settlements s USING (contract_id, attempt_no)
), sums AS (
    SELECT customer_id, count(*) AS contacts, count(DISTINCT contract_id) AS contracts_contacted,
        count(*) FILTER (contact_status = 'SEM_CONTATO') AS unreached, count(*) FILTER (is_negotiation) AS negotiations,
        coalesce(max(days_past_due), 0) AS worst_contact_dpd, sum(overdue_amount) AS contacted_overdue,
        sum(overdue_amount) FILTER (once) AS distinct_overdue, count(settlement_no) AS settlements,
        count(*) FILTER (status = 'CUMPRIDO') AS kept_settlements,
        count(*) FILTER (status = 'QUEBRADO') AS broken_settlements,
        count(*) FILTER (status = 'EM_ABERTO') AS open_settlements, sum(settled_amount) AS settled_amount,
        sum(recovered) AS recovered
    FROM marked GROUP BY ALL
)
SELECT *, ['ACORDO_QUEBRADO', 'RECUPERADO', 'ACORDO_EM_ABERTO', 'DIFICIL_CONTATO', 'EM_COBRANCA'][
        list_position([broken_settlements > 0, recovered > 0, open_settlements > 0, unreached > 2, true],
        true)] AS collection_cluster,
    broken_settlements > 0 OR worst_contact_dpd > 89 OR unreached > 2 AS collection_risk
FROM sums
