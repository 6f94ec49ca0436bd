-- needs: stream_entities
, days AS (SELECT DISTINCT year(order_day) AS y FROM (
    SELECT try(CAST(regexp_extract(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})([ T].*)?$', 1, 's') AS DATE)) AS order_day FROM e_orders) WHERE order_day IS NOT NULL),
used AS (
  SELECT 'fact_orders' AS fact_table, 'CustomerID' AS key_column, 'dim_customers' AS dimension, CustomerID AS v FROM fact_orders_t
  UNION ALL SELECT 'fact_orders', 'ProductID', 'dim_products', ProductID FROM fact_orders_t
  UNION ALL SELECT 'fact_orders', 'PromoID', 'dim_promotions', PromoID FROM fact_orders_t
  UNION ALL SELECT 'fact_orders', 'DateID', 'dim_time', CAST(DateID AS VARCHAR) FROM fact_orders_t
  UNION ALL SELECT 'fact_inventory', 'ProductID', 'dim_products', ProductID FROM fact_inventory_t
  UNION ALL SELECT 'fact_inventory', 'SupplierID', 'dim_suppliers', SupplierID FROM fact_inventory_t
),
held AS (
  SELECT 'dim_customers' AS dimension, 'CustomerID' AS key_column, CustomerID AS v FROM shop_customers
  UNION ALL SELECT 'dim_products', 'ProductID', ProductID FROM dim_products_t
  UNION ALL SELECT 'dim_promotions', 'PromoID', PromoID FROM promo_campaigns
  UNION ALL SELECT 'dim_suppliers', 'SupplierID', SupplierID FROM shop_suppliers WHERE SupplierID IN (SELECT SupplierID FROM product_supply WHERE SupplierID IS NOT NULL)
  UNION ALL SELECT 'dim_time', 'DateID', strftime(unnest(generate_series(make_date((SELECT min(y) FROM days), 1, 1), make_date((SELECT max(y) FROM days), 12, 31), INTERVAL 1 DAY)), '%Y%m%d')
),
n AS (SELECT dimension, key_column, v, count(*) AS k FROM held GROUP BY ALL)
SELECT fact_table, key_column, dimension, count(*) FILTER (v IS NOT NULL AND k = 1) AS matched, count(*) FILTER (v IS NULL) AS missing,
  count(*) FILTER (v IS NOT NULL AND k IS NULL) AS unmatched, count(*) FILTER (v IS NOT NULL AND k > 1) AS ambiguous
FROM used LEFT JOIN n USING (dimension, key_column, v) GROUP BY ALL
