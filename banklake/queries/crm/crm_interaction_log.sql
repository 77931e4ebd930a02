WITH log AS (
    SELECT offer_id, entry_no::INTEGER AS entry_no, campaign_code, customer_id, step.stage,
        list_position(['ENVIADO', 'ENTREGUE', 'ABERTO', 'CLICADO', 'RESPONDIDO'], step.stage) AS stage_order,
        step.occurred_on, strftime(step.occurred_on, '%Y-%m') AS month
    FROM (SELECT *, unnest(interactions) AS step, generate_subscripts(interactions, 1) AS entry_no FROM crm_offers)
)
SELECT row_number() OVER (ORDER BY campaign_code, customer_id, offer_id, stage_order NULLS LAST,
    entry_no) AS interaction_no, *,
    (stage_order > 1) IS TRUE
        AND NOT EXISTS (FROM log other WHERE other.offer_id = log.offer_id
        AND other.stage_order = log.stage_order - 1) AS skips_stage
FROM log
