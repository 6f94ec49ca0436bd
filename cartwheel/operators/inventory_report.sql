-- needs: stream_entities
, sup AS (SELECT ProductID, min(SupplierID) AS SupplierID FROM product_supply GROUP BY ProductID),
cat AS (SELECT ProductID, min(Category) AS Category FROM shop_products GROUP BY ProductID)
SELECT s.SupplierID, c.Category, CAST(count(*) AS BIGINT) AS products, CAST(sum(l.StockLevel) AS BIGINT) AS stock
FROM latest_stock l LEFT JOIN sup s ON s.ProductID = l.ProductID LEFT JOIN cat c ON c.ProductID = l.ProductID
GROUP BY s.SupplierID, c.Category
