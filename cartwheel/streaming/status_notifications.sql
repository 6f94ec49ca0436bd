-- needs: stream_entities
, steps AS (
  SELECT OrderID, Status, min(try(CAST(nullif(regexp_extract(regexp_replace(StatusDate, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})([ T].*)?$', 1, 's'), '') AS DATE))) AS StatusDate
  FROM e_order_status_history WHERE Status IS NOT NULL GROUP BY ALL
),
mail AS (SELECT CustomerID, min(nullif(regexp_replace(Email, '^\s+|\s+$', '', 'g'), '')) AS Email FROM shop_customers GROUP BY ALL)
SELECT s.OrderID, s.Status, s.StatusDate, g.CustomerID, m.Email
FROM steps s JOIN grain g ON g.OrderID = s.OrderID LEFT JOIN mail m ON m.CustomerID = g.CustomerID
