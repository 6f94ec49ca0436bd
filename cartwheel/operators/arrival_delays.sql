-- needs: stream_entities
, f AS (
  SELECT OrderID, min(arrival_ts) AS first_arrival,
    arg_max(OrderDate, (arrival_ts, sequence_number)) AS OrderDate
  FROM e_orders WHERE OrderID IS NOT NULL GROUP BY OrderID
),
d AS (
  SELECT CAST(CAST(first_arrival AS DATE) - CASE WHEN regexp_full_match(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '(?s)(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?')
      THEN try(make_date(CAST(regexp_extract(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 1) AS INT),
                         CAST(regexp_extract(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 2) AS INT),
                         CAST(regexp_extract(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 3) AS INT))) END AS INTEGER) AS delay_days
  FROM f
)
SELECT delay_days, CAST(count(*) AS BIGINT) AS orders FROM d WHERE delay_days IS NOT NULL GROUP BY delay_days
