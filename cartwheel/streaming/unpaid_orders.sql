-- needs: stream_entities
SELECT OrderID, CustomerID, TRY_CAST(TotalAmount AS DECIMAL(10,2)) AS TotalAmount, due_ts
FROM (
  SELECT *, arrival_ts + INTERVAL 24 HOUR AS due_ts FROM e_orders WHERE OrderID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY arrival_ts, sequence_number) = 1
) f
WHERE due_ts <= (SELECT max(arrival_ts) FROM stream_records)
  AND NOT EXISTS (SELECT 1 FROM e_payments p WHERE p.OrderID = f.OrderID AND p.arrival_ts <= f.due_ts)
