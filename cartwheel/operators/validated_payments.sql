-- needs: feed_checks
SELECT file_name, line_no, PaymentID, OrderID, PaymentMethod, PaymentStatus, Amount FROM c_payments WHERE failed_check IS NULL
