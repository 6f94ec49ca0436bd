-- needs: stream_entities
SELECT * FROM e_order_promotions
