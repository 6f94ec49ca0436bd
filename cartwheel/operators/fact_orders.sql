-- needs: stream_entities
SELECT * FROM fact_orders_t
