WITH first_load AS (
    SELECT transaction_id, strftime(occurred_at, '%Y-%m') AS month_before FROM account_transactions
    WHERE ingested_at < TIMESTAMP '2026-12-01' AND transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC, source_file DESC) = 1
), history AS (
    SELECT t.*, month_before, f.transaction_id IS NOT NULL AS in_first,
        ingested_at >= TIMESTAMP '2026-12-01' AS in_second
    FROM latest_transactions t LEFT JOIN first_load f USING (transaction_id)
), months AS (
    SELECT month, count(*) AS transactions, count(*) FILTER (is_valid) AS valid_transactions,
        coalesce(sum(amount) FILTER (is_valid), 0) AS transacted, count(*) FILTER (NOT in_first) AS inserted,
        count(*) FILTER (in_first AND in_second) AS updated
    FROM history GROUP BY ALL
), moves AS (
    SELECT month_before, count(*) AS n FROM history WHERE in_first AND month IS DISTINCT FROM month_before GROUP BY ALL
)
SELECT months.*, coalesce(n, 0) AS moved_out, inserted + updated + moved_out > 0 AS was_rewritten
FROM months LEFT JOIN moves ON month IS NOT DISTINCT FROM month_before
