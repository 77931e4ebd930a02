SELECT *, (card_id IN (SELECT card_id FROM silver_cards)) IS NOT TRUE AS card_orphan,
    (customer_id IN (SELECT customer_id FROM silver_customers)) IS NOT TRUE AS customer_orphan
FROM latest_purchases
