-- needs: stream_entities
SELECT CustomerID, CAST(count(*) AS BIGINT) AS orders, CAST(sum(TotalAmount) AS DECIMAL(20,2)) AS total_spend,
  CAST(sum(TotalAmount) AS DOUBLE) / count(*) AS average_order_value, min(OrderDate) AS first_order_date, max(OrderDate) AS last_order_date
FROM grain GROUP BY CustomerID
