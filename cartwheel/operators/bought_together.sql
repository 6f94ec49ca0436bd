-- needs: stream_entities
SELECT a.ProductID, b.ProductID AS OtherProductID, count(*) AS together,
  count(*) / CAST(any_value(n.orders) AS DOUBLE) AS share,
  count(*) * CAST((SELECT count(DISTINCT OrderID) FROM fact_orders_t WHERE ProductID IS NOT NULL) AS DOUBLE) / (any_value(n.orders) * any_value(m.orders)) AS lift
FROM fact_orders_t a
JOIN fact_orders_t b ON a.OrderID = b.OrderID AND a.ProductID <> b.ProductID
JOIN (SELECT ProductID, count(*) AS orders FROM fact_orders_t GROUP BY ProductID) n ON n.ProductID = a.ProductID
JOIN (SELECT ProductID, count(*) AS orders FROM fact_orders_t GROUP BY ProductID) m ON m.ProductID = b.ProductID
GROUP BY a.ProductID, b.ProductID
HAVING count(*) >= 5
