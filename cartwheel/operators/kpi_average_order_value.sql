-- needs: stream_entities
SELECT CASE WHEN count(*) > 0 THEN CAST(sum(TotalAmount) AS DOUBLE) / count(*) END AS average_order_value FROM grain
