-- needs: stream_entities
SELECT * FROM fact_inventory_t
