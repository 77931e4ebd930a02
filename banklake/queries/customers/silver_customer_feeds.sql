SELECT record_id, customer_id, feed, as_of, valid_to, credit_score,
    upper(trim(COLUMNS('^(segment|app_status|device|city|state|region)$'), ' ')) AS '\1',
    lower(trim(email, ' ')) AS email, regexp_replace(phone, '[^0-9]', '', 'g') AS phone, accepts_marketing,
    row_number() OVER (PARTITION BY customer_id, feed ORDER BY as_of DESC NULLS LAST, record_id DESC) = 1 AS is_current
FROM customer_feeds
