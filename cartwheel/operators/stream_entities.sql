-- Decoded stream records and the entity tables, for DuckDB over a view named stream_records.
rec AS (
  SELECT sequence_number, CAST(arrival_ts AS TIMESTAMP) AS arrival_ts, data,
         try(decode(data)) AS txt
  FROM stream_records
),
dec AS (
  SELECT sequence_number, arrival_ts, txt AS js, json_extract_string(txt, '$.record_type') AS record_type
  FROM rec
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
),
e_orders AS (
  SELECT sequence_number, arrival_ts,
    json_extract_string(js, '$.OrderID') AS OrderID,
    json_extract_string(js, '$.CustomerID') AS CustomerID,
    json_extract_string(js, '$.OrderDate') AS OrderDate,
    CASE WHEN json_type(js, '$.TotalAmount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.TotalAmount') AS DOUBLE) END AS TotalAmount,
    json_extract_string(js, '$.Status') AS Status
  FROM dec WHERE record_type = 'orders'
),
e_order_details AS (
  SELECT sequence_number, arrival_ts,
    json_extract_string(js, '$.OrderDetailID') AS OrderDetailID,
    json_extract_string(js, '$.OrderID') AS OrderID,
    json_extract_string(js, '$.ProductID') AS ProductID,
    CASE WHEN json_type(js, '$.Quantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(js, '$.Quantity') AS INTEGER) END AS Quantity,
    CASE WHEN json_type(js, '$.Subtotal') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.Subtotal') AS DOUBLE) END AS Subtotal
  FROM dec WHERE record_type = 'order_details'
),
e_order_status_history AS (
  SELECT sequence_number, arrival_ts,
    json_extract_string(js, '$.OrderStatusID') AS OrderStatusID,
    json_extract_string(js, '$.OrderID') AS OrderID,
    json_extract_string(js, '$.Status') AS Status,
    json_extract_string(js, '$.StatusDate') AS StatusDate
  FROM dec WHERE record_type = 'order_status_history'
),
e_order_promotions AS (
  SELECT sequence_number, arrival_ts,
    json_extract_string(js, '$.OrderPromotionID') AS OrderPromotionID,
    json_extract_string(js, '$.OrderID') AS OrderID,
    json_extract_string(js, '$.PromotionID') AS PromotionID,
    CASE WHEN json_type(js, '$.DiscountApplied') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.DiscountApplied') AS DOUBLE) END AS DiscountApplied
  FROM dec WHERE record_type = 'order_promotions'
),
e_payments AS (
  SELECT sequence_number, arrival_ts,
    json_extract_string(js, '$.PaymentID') AS PaymentID,
    json_extract_string(js, '$.OrderID') AS OrderID,
    json_extract_string(js, '$.PaymentMethod') AS PaymentMethod,
    json_extract_string(js, '$.PaymentStatus') AS PaymentStatus,
    CASE WHEN json_type(js, '$.Amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.Amount') AS DOUBLE) END AS Amount
  FROM dec WHERE record_type = 'payments'
),
e_inventory AS (
  SELECT sequence_number, arrival_ts,
    json_extract_string(js, '$.InventoryID') AS InventoryID,
    json_extract_string(js, '$.ProductID') AS ProductID,
    CASE WHEN json_type(js, '$.StockLevel') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(js, '$.StockLevel') AS INTEGER) END AS StockLevel,
    json_extract_string(js, '$.LastUpdated') AS LastUpdated
  FROM dec WHERE record_type = 'inventory'
),
-- The latest version of each order, its chosen children and its parsed date.
o_latest AS (
  SELECT * FROM e_orders WHERE OrderID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY arrival_ts DESC, sequence_number DESC) = 1
),
ch_promo AS (
  SELECT OrderID, PromotionID AS PromoID, DiscountApplied FROM e_order_promotions WHERE OrderID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY OrderPromotionID ASC NULLS LAST, PromotionID ASC NULLS FIRST, DiscountApplied ASC NULLS FIRST) = 1
),
ch_pay AS (
  SELECT OrderID, PaymentMethod, PaymentStatus FROM e_payments WHERE OrderID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY PaymentID ASC NULLS LAST, PaymentMethod ASC NULLS FIRST, PaymentStatus ASC NULLS FIRST) = 1
),
ship_staged AS (
  SELECT ShipmentID, OrderID, Carrier, TrackingNumber, Status,
    CASE WHEN regexp_full_match(regexp_replace(DeliveryDate, '^\s+|\s+$', '', 'g'), '(?s)(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?')
      THEN try(make_date(CAST(regexp_extract(regexp_replace(DeliveryDate, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 1) AS INT),
                         CAST(regexp_extract(regexp_replace(DeliveryDate, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 2) AS INT),
                         CAST(regexp_extract(regexp_replace(DeliveryDate, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 3) AS INT))) END AS DeliveryDate
  FROM shipment_extract
),
ch_ship AS (
  SELECT OrderID, DeliveryDate FROM ship_staged WHERE OrderID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY ShipmentID ASC NULLS LAST, DeliveryDate ASC NULLS FIRST) = 1
),
o_dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '(?s)(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?')
      THEN try(make_date(CAST(regexp_extract(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 1) AS INT),
                         CAST(regexp_extract(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 2) AS INT),
                         CAST(regexp_extract(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 3) AS INT))) END AS order_day
  FROM o_latest
),
grain AS (
  SELECT o.OrderID, o.CustomerID, o.order_day AS OrderDate, TRY_CAST(o.TotalAmount AS DECIMAL(10,2)) AS TotalAmount,
    p.PromoID, TRY_CAST(p.DiscountApplied AS DECIMAL(10,2)) AS DiscountApplied,
    y.PaymentMethod, y.PaymentStatus, s.DeliveryDate, o.Status AS OrderStatus,
    CAST(coalesce(l.n, 0) AS BIGINT) AS line_count
  FROM o_dated o
  LEFT JOIN ch_promo p ON p.OrderID = o.OrderID
  LEFT JOIN ch_pay y ON y.OrderID = o.OrderID
  LEFT JOIN ch_ship s ON s.OrderID = o.OrderID
  LEFT JOIN (SELECT OrderID, count(DISTINCT OrderDetailID) AS n FROM e_order_details WHERE OrderID IS NOT NULL GROUP BY OrderID) l
    ON l.OrderID = o.OrderID
),
-- Details, promotions and payments one per own ID (copies collapse to the latest arrival).
d_one AS (
  SELECT * FROM e_order_details WHERE OrderDetailID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY OrderDetailID ORDER BY arrival_ts DESC, sequence_number DESC) = 1
),
p_one AS (
  SELECT * FROM e_order_promotions WHERE OrderPromotionID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY OrderPromotionID ORDER BY arrival_ts DESC, sequence_number DESC) = 1
),
y_one AS (
  SELECT * FROM e_payments WHERE PaymentID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY PaymentID ORDER BY arrival_ts DESC, sequence_number DESC) = 1
),
-- The product dimension: catalogue rows by bridge rows, price as a decimal.
dim_products_t AS (
  SELECT p.ProductID, p.Name, p.Category,
    CASE WHEN regexp_full_match(regexp_replace(p.Price, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d+)?')
      THEN TRY_CAST(regexp_replace(p.Price, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END AS Price,
    b.SupplierID
  FROM shop_products p LEFT JOIN product_supply b ON b.ProductID = p.ProductID
),
fact_orders_t AS (
  SELECT g.OrderID, g.CustomerID, d.ProductID, g.PromoID,
    CAST(strftime(g.OrderDate, '%Y%m%d') AS INTEGER) AS DateID,
    g.TotalAmount, g.DiscountApplied, g.PaymentMethod, g.PaymentStatus, g.DeliveryDate, g.OrderStatus
  FROM grain g
  LEFT JOIN (SELECT DISTINCT OrderID, ProductID FROM e_order_details WHERE OrderID IS NOT NULL) d ON d.OrderID = g.OrderID
),
fact_inventory_t AS (
  SELECT i.InventoryID, i.ProductID, dp.SupplierID, i.StockLevel,
    CASE WHEN regexp_full_match(i.LastUpdated, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      THEN try(CAST(i.LastUpdated AS TIMESTAMP)) END AS LastUpdated
  FROM e_inventory i LEFT JOIN dim_products_t dp ON dp.ProductID = i.ProductID
),
latest_stock AS (
  SELECT ProductID, InventoryID, StockLevel, LastUpdated, readings FROM (
    SELECT ProductID, InventoryID, StockLevel, LastUpdated,
      count(DISTINCT InventoryID) OVER (PARTITION BY ProductID) AS readings,
      row_number() OVER (PARTITION BY ProductID ORDER BY LastUpdated DESC NULLS LAST, InventoryID DESC NULLS LAST, StockLevel DESC NULLS LAST) AS rn
    FROM (SELECT ProductID, InventoryID, StockLevel,
            CASE WHEN regexp_full_match(LastUpdated, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN try(CAST(LastUpdated AS TIMESTAMP)) END AS LastUpdated
          FROM e_inventory WHERE ProductID IS NOT NULL)
  ) WHERE rn = 1
)
