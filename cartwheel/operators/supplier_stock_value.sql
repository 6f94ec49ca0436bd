-- needs: stream_entities
, price AS (
  SELECT ProductID, min(CASE WHEN regexp_full_match(regexp_replace(Price, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d+)?')
      THEN TRY_CAST(regexp_replace(Price, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END) AS price
  FROM shop_products GROUP BY ProductID
),
sup AS (SELECT ProductID, min(SupplierID) AS SupplierID FROM product_supply GROUP BY ProductID)
SELECT s.SupplierID, CAST(count(*) AS BIGINT) AS products, CAST(sum(l.StockLevel) AS BIGINT) AS stock,
  CAST(sum(CAST(CAST(l.StockLevel AS DECIMAL(20,2)) * p.price AS DECIMAL(20,2))) AS DECIMAL(20,2)) AS stock_value
FROM latest_stock l LEFT JOIN price p ON p.ProductID = l.ProductID LEFT JOIN sup s ON s.ProductID = l.ProductID
GROUP BY s.SupplierID
