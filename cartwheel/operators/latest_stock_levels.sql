-- needs: stream_entities
SELECT ProductID, InventoryID, StockLevel, LastUpdated, CAST(readings AS BIGINT) AS readings FROM latest_stock
