-- needs: stream_entities
, s AS (
  SELECT OrderStatusID, OrderID, Status, CASE WHEN regexp_full_match(regexp_replace(StatusDate, '^\s+|\s+$', '', 'g'), '(?s)(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?') THEN try(make_date(CAST(regexp_extract(regexp_replace(StatusDate, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 1) AS INT), CAST(regexp_extract(regexp_replace(StatusDate, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 2) AS INT), CAST(regexp_extract(regexp_replace(StatusDate, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 3) AS INT))) END AS StatusDate FROM e_order_status_history
  WHERE OrderID IS NOT NULL AND OrderStatusID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY OrderStatusID ORDER BY arrival_ts DESC, sequence_number DESC) = 1
)
SELECT OrderStatusID, OrderID, Status, StatusDate,
  CAST(row_number() OVER w AS INTEGER) AS step,
  lag(Status) OVER w AS previous_status,
  CAST(StatusDate - lag(StatusDate) OVER w AS INTEGER) AS days_since_previous,
  row_number() OVER w = count(*) OVER (PARTITION BY OrderID) AS is_latest
FROM s WINDOW w AS (PARTITION BY OrderID ORDER BY StatusDate ASC NULLS FIRST, OrderStatusID ASC)
