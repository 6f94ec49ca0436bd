-- needs: stream_entities
SELECT CAST(sum(TotalAmount) AS DECIMAL(20,2)) AS total_revenue, CAST(count(*) AS BIGINT) AS total_orders,
  CASE WHEN count(*) > 0 THEN CAST(sum(TotalAmount) AS DOUBLE) / count(*) END AS average_order_value FROM grain
