-- needs: stream_entities
SELECT * FROM dim_products_t
