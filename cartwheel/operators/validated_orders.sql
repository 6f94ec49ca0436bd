-- needs: feed_checks
SELECT file_name, line_no, OrderID, CustomerID, OrderDate, TotalAmount, Status FROM c_orders WHERE failed_check IS NULL
