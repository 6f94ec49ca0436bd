-- needs: feed_checks
SELECT file_name, line_no, InventoryID, ProductID, StockLevel, LastUpdated FROM c_inventory WHERE failed_check IS NULL
