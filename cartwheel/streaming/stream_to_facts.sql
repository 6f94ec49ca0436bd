-- needs: stream_entities
SELECT 'fact_orders' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM fact_orders_t
UNION ALL SELECT 'fact_inventory', count(*) FROM fact_inventory_t
