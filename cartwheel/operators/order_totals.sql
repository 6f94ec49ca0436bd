-- needs: stream_entities
, l AS (SELECT OrderID, sum(TRY_CAST(Subtotal AS DECIMAL(10,2))) AS s FROM d_one GROUP BY OrderID),
dc AS (SELECT OrderID, sum(TRY_CAST(DiscountApplied AS DECIMAL(10,2))) AS s FROM p_one GROUP BY OrderID),
t AS (
  SELECT g.OrderID, CAST(coalesce(l.s, 0) AS DECIMAL(20,2)) AS lines_subtotal, CAST(coalesce(dc.s, 0) AS DECIMAL(20,2)) AS discount, g.TotalAmount
  FROM grain g LEFT JOIN l ON l.OrderID = g.OrderID LEFT JOIN dc ON dc.OrderID = g.OrderID
)
SELECT OrderID, lines_subtotal, discount, CAST(lines_subtotal - discount AS DECIMAL(20,2)) AS computed_total,
  TotalAmount AS stated_total, CAST(TotalAmount - (lines_subtotal - discount) AS DECIMAL(20,2)) AS difference FROM t
