WITH compared AS (
    SELECT customer_id, unnest(CASE feed
        WHEN 'ADDRESS' THEN [['CITY', c.city, f.city], ['STATE', c.state, f.state]]
        WHEN 'SEGMENT' THEN [['SEGMENT', c.segment, f.segment]]
        WHEN 'APP' THEN [['STATUS', c.status, f.app_status]] END) AS pair, updated_on, record_id, as_of
    FROM silver_customers JOIN bank_customers c USING (customer_id) JOIN silver_customer_feeds f USING (customer_id)
    WHERE is_current
)
SELECT customer_id, pair[1] AS field, upper(trim(pair[2], ' ')) AS core_value, pair[3] AS feed_value,
    updated_on AS core_updated_on, record_id, as_of AS feed_as_of
FROM compared
WHERE '' NOT IN (core_value, feed_value) AND core_value <> feed_value AND (
    field <> 'STATUS'
    OR core_value = 'ATIVO' AND feed_value IN ('INATIVO', 'BLOQUEADO', 'DESINSTALADO')
    OR feed_value = 'ATIVO' AND core_value IN ('INATIVO', 'BLOQUEADO', 'ENCERRADO')
)
