-- needs: stream_entities
, known AS (SELECT DISTINCT OrderID FROM e_orders WHERE OrderID IS NOT NULL AND OrderID <> ''),
kids AS (
  SELECT 'order_details' AS record_type, OrderDetailID AS record_id, OrderID FROM d_one
  UNION ALL SELECT 'order_status_history', OrderStatusID, OrderID FROM e_order_status_history WHERE OrderStatusID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY OrderStatusID ORDER BY arrival_ts DESC, sequence_number DESC) = 1
  UNION ALL SELECT 'order_promotions', OrderPromotionID, OrderID FROM p_one
  UNION ALL SELECT 'payments', PaymentID, OrderID FROM y_one
  UNION ALL SELECT 'shipments', ShipmentID, min(OrderID) FROM shipment_extract WHERE ShipmentID IS NOT NULL GROUP BY ShipmentID
)
SELECT record_type, record_id, OrderID FROM kids WHERE OrderID IS NULL OR OrderID NOT IN (SELECT OrderID FROM known)
