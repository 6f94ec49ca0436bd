-- needs: stream_entities
SELECT record_type, coalesce(record_type IN ('orders', 'order_details', 'order_status_history', 'order_promotions', 'payments', 'inventory', 'shipments'), false) AS known,
  count(*) AS records, count(DISTINCT data) AS distinct_payloads
FROM (SELECT r.data, CASE WHEN r.txt IS NOT NULL AND json_valid(r.txt) AND json_type(r.txt) = 'OBJECT' AND json_type(r.txt, '$.record_type') = 'VARCHAR'
                          THEN json_extract_string(r.txt, '$.record_type') END AS record_type FROM rec r)
GROUP BY record_type
