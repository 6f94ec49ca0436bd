-- needs: feed_checks
SELECT OrderID, CustomerID, OrderDate, TotalAmount, Status, 'orders' AS record_type, DATE '2026-12-31' AS load_date
FROM c_orders WHERE failed_check IS NULL
