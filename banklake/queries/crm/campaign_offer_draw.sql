SELECT row_number() OVER (ORDER BY campaign_code, customer_id) AS offer_no, *,
    ('0x' || md5(campaign_code || '|' || customer_id || '|send')[:8])::BIGINT / 4294967296 < 0.72 AS is_sent
FROM campaign_audiences
WHERE ('0x' || md5(campaign_code || '|' || customer_id || '|offer')[:8])::BIGINT / 4294967296 < 0.18
