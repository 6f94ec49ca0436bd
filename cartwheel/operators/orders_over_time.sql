-- needs: stream_entities
SELECT OrderDate AS order_date, CAST(count(DISTINCT OrderID) AS BIGINT) AS orders FROM grain WHERE OrderDate IS NOT NULL GROUP BY OrderDate
