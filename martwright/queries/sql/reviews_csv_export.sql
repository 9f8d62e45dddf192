SELECT nullif(COLUMNS('_id$'), ''), review_score, nullif(COLUMNS('_(title|message|date|timestamp)$'), '')
FROM shop_order_reviews
