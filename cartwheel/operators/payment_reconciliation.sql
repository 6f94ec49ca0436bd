-- needs: stream_entities
, pay AS (SELECT OrderID, count(*) AS n, CAST(sum(TRY_CAST(Amount AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS paid FROM y_one GROUP BY OrderID)
SELECT g.OrderID, g.TotalAmount, CAST(coalesce(p.n, 0) AS BIGINT) AS payments, p.paid AS paid_total,
  CAST(p.paid - g.TotalAmount AS DECIMAL(20,2)) AS difference
FROM grain g LEFT JOIN pay p ON p.OrderID = g.OrderID
WHERE coalesce(p.n, 0) = 0 OR p.paid IS NULL OR g.TotalAmount IS NULL OR p.paid <> g.TotalAmount
