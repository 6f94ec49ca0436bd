-- needs: stream_entities
SELECT 'dim_customers' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM shop_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products_t
UNION ALL SELECT 'dim_suppliers', count(*) FROM shop_suppliers WHERE SupplierID IN (SELECT SupplierID FROM product_supply WHERE SupplierID IS NOT NULL)
UNION ALL SELECT 'dim_promotions', count(*) FROM promo_campaigns
UNION ALL SELECT 'shipments', count(*) FROM shipment_extract
UNION ALL SELECT 'product_suppliers', count(*) FROM product_supply
