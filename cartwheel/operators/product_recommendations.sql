-- needs: stream_entities
, bought AS (
  SELECT DISTINCT o.CustomerID, d.ProductID
  FROM o_latest o JOIN e_order_details d ON d.OrderID = o.OrderID
  WHERE o.CustomerID IS NOT NULL AND d.ProductID IS NOT NULL
),
cat AS (SELECT ProductID, min(Category) AS Category FROM shop_products WHERE Category IS NOT NULL GROUP BY ProductID),
pop AS (SELECT b.ProductID, c.Category, count(*) AS buyers FROM bought b JOIN cat c ON c.ProductID = b.ProductID GROUP BY b.ProductID, c.Category),
owned AS (SELECT b.CustomerID, c.Category, count(*) AS owned FROM bought b JOIN cat c ON c.ProductID = b.ProductID GROUP BY b.CustomerID, c.Category),
fav AS (SELECT CustomerID, Category FROM owned QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY owned DESC, Category ASC) = 1),
ranked AS (SELECT ProductID, Category, buyers, row_number() OVER (PARTITION BY Category ORDER BY buyers DESC, ProductID ASC) AS cat_rank FROM pop),
fresh AS (
  SELECT f.CustomerID, r.ProductID, r.Category, r.buyers, r.cat_rank
  FROM fav f JOIN ranked r ON r.Category = f.Category
  WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.CustomerID = f.CustomerID AND b.ProductID = r.ProductID)
)
SELECT CustomerID, ProductID, Category, CAST(buyers AS BIGINT) AS buyers, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY cat_rank) AS rank FROM fresh
) WHERE rank <= 5
