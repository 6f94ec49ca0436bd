-- needs: stream_entities
, counts AS (SELECT ProductID, CAST(count(DISTINCT OrderID) AS BIGINT) AS orders FROM fact_orders_t WHERE ProductID IS NOT NULL GROUP BY ProductID)
SELECT ProductID, orders, CAST(row_number() OVER (ORDER BY orders DESC, ProductID ASC) AS INTEGER) AS rank
FROM counts ORDER BY orders DESC, ProductID ASC LIMIT 10
