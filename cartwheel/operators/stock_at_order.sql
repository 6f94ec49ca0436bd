-- needs: stream_entities
SELECT OrderDetailID, OrderID, ProductID, OrderDate, Quantity, InventoryID, StockLevel, LastUpdated, Quantity > StockLevel AS short
FROM (
  SELECT l.OrderDetailID, l.OrderID, l.ProductID, g.OrderDate, l.Quantity, i.InventoryID, i.StockLevel, i.LastUpdated, i.sequence_number AS place
  FROM (
    SELECT * FROM e_order_details WHERE OrderDetailID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY OrderDetailID ORDER BY sequence_number DESC) = 1
  ) l
  JOIN grain g ON g.OrderID = l.OrderID
  LEFT JOIN (
    SELECT InventoryID, ProductID, StockLevel, sequence_number,
      CASE WHEN regexp_full_match(LastUpdated, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try(CAST(LastUpdated AS TIMESTAMP)) END AS LastUpdated
    FROM e_inventory
  ) i ON i.ProductID = l.ProductID AND i.LastUpdated < CAST(g.OrderDate AS TIMESTAMP)
)
QUALIFY row_number() OVER (PARTITION BY OrderDetailID ORDER BY LastUpdated DESC NULLS LAST, InventoryID DESC NULLS LAST, place DESC) = 1
