-- needs: stream_entities
, s AS (
  SELECT ShipmentID, OrderID, Carrier, DeliveryDate FROM ship_staged WHERE ShipmentID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ShipmentID ORDER BY OrderID ASC NULLS FIRST, Carrier ASC NULLS FIRST, DeliveryDate ASC NULLS FIRST) = 1
),
d AS (SELECT s.Carrier, CAST(s.DeliveryDate - g.OrderDate AS INTEGER) AS days FROM s LEFT JOIN grain g ON g.OrderID = s.OrderID)
SELECT Carrier, CAST(count(*) AS BIGINT) AS shipments, CAST(count(days) AS BIGINT) AS delivered, avg(days) AS average_days,
  min(days) AS min_days, max(days) AS max_days, CAST(count(*) FILTER (WHERE days > 7) AS BIGINT) AS late
FROM d GROUP BY Carrier
