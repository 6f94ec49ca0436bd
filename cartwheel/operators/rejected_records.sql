-- needs: feed_checks
SELECT feed, file_name, line_no, line, failed_check,
  failed_check || CASE
    WHEN failed_check IN ('TotalAmount', 'Subtotal', 'DiscountApplied', 'Amount') THEN ' is not a finite number'
    WHEN failed_check IN ('Quantity', 'StockLevel') THEN ' is not an integer'
    WHEN failed_check = 'LastUpdated' THEN ' is missing'
    WHEN failed_check = 'StatusDate' AND NOT empty_date THEN ' is not a real yyyy-M-d date'
    ELSE ' is empty or missing' END AS message
FROM c_all WHERE failed_check IS NOT NULL
