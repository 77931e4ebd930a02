WITH RECURSIVE holders AS (
    SELECT customer_id, 'tax ' || tax_id_hash AS identifier FROM bank_customers
    UNION SELECT customer_id, unnest(['email ' || nullif(email, ''),
        'phone ' || if(trim(phone, '0') = '', NULL, phone)])
    FROM silver_customer_feeds SEMI JOIN bank_customers USING (customer_id) WHERE feed = 'CONTACT'
), links AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY identifier) AS b FROM holders
        WHERE identifier IS NOT NULL
), both_ways AS (
    SELECT a, b FROM links WHERE a <> b UNION SELECT b, a FROM links WHERE a <> b
), reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM bank_customers
    UNION SELECT b, origin FROM reached JOIN both_ways ON a = customer_id WHERE origin < b
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size FROM reached
    GROUP BY customer_id
