-- needs: feed_checks
SELECT file_name, line_no, OrderStatusID, OrderID, Status, StatusDate FROM c_order_status_history WHERE failed_check IS NULL
