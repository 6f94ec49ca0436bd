-- needs: stream_entities
, cat AS (SELECT ProductID, min(Category) AS Category FROM shop_products GROUP BY ProductID),
top AS (SELECT count(*) AS n FROM (SELECT DISTINCT ProductID FROM fact_orders_t WHERE ProductID IS NOT NULL))
SELECT 'fact_orders' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM fact_orders_t
UNION ALL SELECT 'fact_inventory', count(*) FROM fact_inventory_t
UNION ALL SELECT 'kpi', 1
UNION ALL SELECT 'orders_over_time', count(DISTINCT OrderDate) FROM grain WHERE OrderDate IS NOT NULL
UNION ALL SELECT 'revenue_by_category', count(*) FROM (SELECT DISTINCT c.Category FROM d_one d LEFT JOIN cat c ON c.ProductID = d.ProductID)
UNION ALL SELECT 'top_products', least(n, 10) FROM top
