-- needs: feed_checks
SELECT file_name, line_no, OrderDetailID, OrderID, ProductID, Quantity, Subtotal FROM c_order_details WHERE failed_check IS NULL
