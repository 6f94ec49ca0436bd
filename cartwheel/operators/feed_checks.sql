-- Feed data lines split into stripped fields, and each feed's first failed check,
-- for DuckDB over a view named feed_lines.
fl AS (
  SELECT feed, file_name, line_no, line, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',') AS parts
  FROM feed_lines WHERE line_no > 1
),
ff AS (
  SELECT feed, file_name, line_no, line,
    CASE WHEN len(parts) >= 1 THEN regexp_replace(parts[1], '^\s+|\s+$', '', 'g') END AS f1,
    CASE WHEN len(parts) >= 2 THEN regexp_replace(parts[2], '^\s+|\s+$', '', 'g') END AS f2,
    CASE WHEN len(parts) >= 3 THEN regexp_replace(parts[3], '^\s+|\s+$', '', 'g') END AS f3,
    CASE WHEN len(parts) >= 4 THEN regexp_replace(parts[4], '^\s+|\s+$', '', 'g') END AS f4,
    CASE WHEN len(parts) >= 5 THEN regexp_replace(parts[5], '^\s+|\s+$', '', 'g') END AS f5
  FROM fl
),
c_orders AS (
  SELECT feed, file_name, line_no, line, f1 AS OrderID, f2 AS CustomerID, f3 AS OrderDate,
    CASE WHEN f4 IS NULL THEN 0.0 WHEN regexp_full_match(f4, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(f4 AS DOUBLE)) THEN TRY_CAST(f4 AS DOUBLE) END AS TotalAmount,
    f5 AS Status,
    CASE WHEN f4 IS NOT NULL AND NOT (regexp_full_match(f4, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND coalesce(isfinite(TRY_CAST(f4 AS DOUBLE)), false)) THEN 'TotalAmount'
         WHEN coalesce(f1, '') = '' THEN 'OrderID'
         WHEN coalesce(f2, '') = '' THEN 'CustomerID' END AS failed_check
  FROM ff WHERE feed = 'orders'
),
c_order_details AS (
  SELECT feed, file_name, line_no, line, f1 AS OrderDetailID, f2 AS OrderID, f3 AS ProductID,
    CASE WHEN f4 IS NULL THEN 0 WHEN regexp_full_match(f4, '[+-]?\d+') THEN TRY_CAST(f4 AS INTEGER) END AS Quantity,
    CASE WHEN f5 IS NULL THEN 0.0 WHEN regexp_full_match(f5, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(f5 AS DOUBLE)) THEN TRY_CAST(f5 AS DOUBLE) END AS Subtotal,
    CASE WHEN f4 IS NOT NULL AND NOT (regexp_full_match(f4, '[+-]?\d+') AND TRY_CAST(f4 AS INTEGER) IS NOT NULL) THEN 'Quantity'
         WHEN f5 IS NOT NULL AND NOT (regexp_full_match(f5, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND coalesce(isfinite(TRY_CAST(f5 AS DOUBLE)), false)) THEN 'Subtotal'
         WHEN coalesce(f1, '') = '' THEN 'OrderDetailID'
         WHEN coalesce(f2, '') = '' THEN 'OrderID' END AS failed_check
  FROM ff WHERE feed = 'order_details'
),
c_order_status_history AS (
  SELECT feed, file_name, line_no, line, f1 AS OrderStatusID, f2 AS OrderID, f3 AS Status, f4 AS StatusDate,
    CASE WHEN coalesce(f1, '') = '' THEN 'OrderStatusID'
         WHEN coalesce(f2, '') = '' THEN 'OrderID'
         WHEN coalesce(f4, '') = '' THEN 'StatusDate'
         WHEN NOT regexp_full_match(f4, '\d{4}-\d{1,2}-\d{1,2}')
           OR try(make_date(CAST(split_part(f4, '-', 1) AS INT), CAST(split_part(f4, '-', 2) AS INT), CAST(split_part(f4, '-', 3) AS INT))) IS NULL
           THEN 'StatusDate' END AS failed_check,
    coalesce(f4, '') = '' AS empty_date
  FROM ff WHERE feed = 'order_status_history'
),
c_order_promotions AS (
  SELECT feed, file_name, line_no, line, f1 AS OrderPromotionID, f2 AS OrderID, f3 AS PromotionID,
    CASE WHEN f4 IS NULL THEN 0.0 WHEN regexp_full_match(f4, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(f4 AS DOUBLE)) THEN TRY_CAST(f4 AS DOUBLE) END AS DiscountApplied,
    CASE WHEN f4 IS NOT NULL AND NOT (regexp_full_match(f4, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND coalesce(isfinite(TRY_CAST(f4 AS DOUBLE)), false)) THEN 'DiscountApplied'
         WHEN coalesce(f1, '') = '' THEN 'OrderPromotionID'
         WHEN coalesce(f3, '') = '' THEN 'PromotionID' END AS failed_check
  FROM ff WHERE feed = 'order_promotions'
),
c_payments AS (
  SELECT feed, file_name, line_no, line, f1 AS PaymentID, f2 AS OrderID, f3 AS PaymentMethod, f4 AS PaymentStatus,
    CASE WHEN f5 IS NULL THEN 0.0 WHEN regexp_full_match(f5, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(f5 AS DOUBLE)) THEN TRY_CAST(f5 AS DOUBLE) END AS Amount,
    CASE WHEN f5 IS NOT NULL AND NOT (regexp_full_match(f5, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND coalesce(isfinite(TRY_CAST(f5 AS DOUBLE)), false)) THEN 'Amount'
         WHEN coalesce(f1, '') = '' THEN 'PaymentID'
         WHEN coalesce(f2, '') = '' THEN 'OrderID' END AS failed_check
  FROM ff WHERE feed = 'payments'
),
c_inventory AS (
  SELECT feed, file_name, line_no, line, f1 AS InventoryID, f2 AS ProductID,
    CASE WHEN regexp_full_match(f3, '[+-]?\d+') THEN TRY_CAST(f3 AS INTEGER) END AS StockLevel,
    split_part(f4, '.', 1) AS LastUpdated,
    CASE WHEN f3 IS NULL OR NOT regexp_full_match(f3, '[+-]?\d+') OR TRY_CAST(f3 AS INTEGER) IS NULL THEN 'StockLevel'
         WHEN f4 IS NULL THEN 'LastUpdated' END AS failed_check
  FROM ff WHERE feed = 'inventory'
),
c_all AS (
  SELECT feed, file_name, line_no, line, failed_check, NULL AS empty_date FROM c_orders
  UNION ALL SELECT feed, file_name, line_no, line, failed_check, NULL FROM c_order_details
  UNION ALL SELECT feed, file_name, line_no, line, failed_check, empty_date FROM c_order_status_history
  UNION ALL SELECT feed, file_name, line_no, line, failed_check, NULL FROM c_order_promotions
  UNION ALL SELECT feed, file_name, line_no, line, failed_check, NULL FROM c_payments
  UNION ALL SELECT feed, file_name, line_no, line, failed_check, NULL FROM c_inventory
)
