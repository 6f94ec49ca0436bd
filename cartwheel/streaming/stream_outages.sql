-- needs: stream_entities
SELECT record_type, silent_from, silent_until
FROM (
  SELECT record_type, arrival_ts AS silent_from, lead(arrival_ts) OVER (PARTITION BY record_type ORDER BY arrival_ts) AS silent_until
  FROM dec
  WHERE record_type IN ('orders', 'order_details', 'order_status_history', 'order_promotions', 'payments', 'inventory', 'shipments')
)
WHERE coalesce(silent_until, (SELECT max(arrival_ts) FROM stream_records)) >= silent_from + INTERVAL 12 HOUR
