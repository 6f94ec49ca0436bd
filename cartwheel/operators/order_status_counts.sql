-- needs: stream_entities
SELECT OrderDate AS order_date, OrderStatus, CAST(count(*) AS BIGINT) AS orders, CAST(sum(TotalAmount) AS DECIMAL(20,2)) AS revenue
FROM grain WHERE OrderDate IS NOT NULL GROUP BY OrderDate, OrderStatus
