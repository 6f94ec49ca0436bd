SELECT SupplierID, Name, ContactInfo FROM shop_suppliers WHERE SupplierID IN (SELECT SupplierID FROM product_supply WHERE SupplierID IS NOT NULL)
