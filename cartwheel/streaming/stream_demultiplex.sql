-- needs: stream_entities
, names AS (SELECT unnest(['orders', 'order_details', 'order_status_history', 'order_promotions', 'payments', 'inventory', 'shipments']) AS record_type)
SELECT n.record_type, CAST(count(d.sequence_number) AS BIGINT) AS records FROM names n LEFT JOIN dec d ON d.record_type = n.record_type GROUP BY n.record_type
