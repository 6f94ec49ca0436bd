-- needs: stream_entities, feed_checks
, o AS (
  SELECT *, try(CAST(nullif(regexp_extract(OrderDate, '^(\d{4}-\d{1,2}-\d{1,2})([ T].*)?$', 1, 's'), '') AS DATE)) AS day
  FROM c_orders WHERE failed_check IS NULL QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY file_name DESC, line_no DESC) = 1
),
d AS (SELECT DISTINCT OrderID, ProductID FROM c_order_details WHERE failed_check IS NULL),
p AS (
  SELECT * FROM c_order_promotions WHERE failed_check IS NULL
  QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY OrderPromotionID, file_name DESC, line_no DESC) = 1
),
y AS (
  SELECT * FROM c_payments WHERE failed_check IS NULL
  QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY PaymentID, file_name DESC, line_no DESC) = 1
)
SELECT o.OrderID, o.CustomerID, d.ProductID, p.PromotionID AS PromoID, CAST(strftime(o.day, '%Y%m%d') AS INTEGER) AS DateID,
  TRY_CAST(o.TotalAmount AS DECIMAL(10,2)) AS TotalAmount, TRY_CAST(p.DiscountApplied AS DECIMAL(10,2)) AS DiscountApplied,
  y.PaymentMethod, y.PaymentStatus, s.DeliveryDate, o.Status AS OrderStatus
FROM o LEFT JOIN d ON d.OrderID = o.OrderID LEFT JOIN p ON p.OrderID = o.OrderID
LEFT JOIN y ON y.OrderID = o.OrderID LEFT JOIN ch_ship s ON s.OrderID = o.OrderID
