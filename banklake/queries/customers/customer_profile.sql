WITH newest AS (SELECT * FROM silver_customer_feeds WHERE is_current),
merged AS (
    SELECT customer_id, coalesce(sc.credit_score, core.credit_score) AS credit_score,
        coalesce(sg.segment, upper(trim(core.segment, ' ')), 'NAO_INFORMADO') AS segment,
        coalesce(ad.city, upper(trim(core.city, ' '))) AS city,
        coalesce(ad.state, upper(trim(core.state, ' '))) AS state,
        coalesce(ad.region, upper(trim(core.region, ' '))) AS region,
        upper(trim(core.status, ' ')) AS status, coalesce(ap.app_status, 'SEM_APP') AS app_status,
        (DATE '2026-12-31' - ap.as_of)::INTEGER AS days_since_login, co.email, co.phone, co.accepts_marketing
    FROM bank_customers core
    SEMI JOIN silver_customers USING (customer_id)
    LEFT JOIN (FROM newest WHERE feed = 'SCORE') sc USING (customer_id)
    LEFT JOIN (FROM newest WHERE feed = 'SEGMENT') sg USING (customer_id)
    LEFT JOIN (FROM newest WHERE feed = 'ADDRESS') ad USING (customer_id)
    LEFT JOIN (FROM newest WHERE feed = 'APP') ap USING (customer_id)
    LEFT JOIN (FROM newest WHERE feed = 'CONTACT') co USING (customer_id)
)
SELECT customer_id, credit_score,
    CASE WHEN credit_score < 520 THEN 'D' WHEN credit_score < 650 THEN 'C' WHEN credit_score < 760 THEN 'B'
         WHEN credit_score >= 760 THEN 'A' ELSE 'SEM_SCORE' END AS rating,
    segment, city, state, region, status, app_status,
    (status IN ('ATIVO', 'EM_ANALISE')) IS TRUE OR app_status = 'ATIVO' AS is_active,
    days_since_login, email, phone, accepts_marketing
FROM merged
