-- needs: stream_entities
, cat AS (SELECT ProductID, min(Category) AS Category FROM shop_products GROUP BY ProductID),
rev AS (
  SELECT c.Category, CAST(coalesce(sum(TRY_CAST(d.Subtotal AS DECIMAL(10,2))), 0) AS DECIMAL(20,2)) AS revenue
  FROM d_one d LEFT JOIN cat c ON c.ProductID = d.ProductID GROUP BY c.Category
)
SELECT Category, revenue, CASE WHEN sum(revenue) OVER () <> 0 THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS share FROM rev
