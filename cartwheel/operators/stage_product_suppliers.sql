SELECT ProductSupplierID, ProductID, SupplierID FROM product_supply
