-- needs: stream_entities
, d AS (SELECT CASE WHEN regexp_full_match(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '(?s)(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?') THEN try(make_date(CAST(regexp_extract(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 1) AS INT), CAST(regexp_extract(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 2) AS INT), CAST(regexp_extract(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 3) AS INT))) END AS day FROM e_orders),
b AS (SELECT min(year(day)) AS y0, max(year(day)) AS y1 FROM d WHERE day IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(make_date(y0, 1, 1), make_date(y1, 12, 31), INTERVAL 1 DAY)) AS DATE) AS Date FROM b WHERE y0 IS NOT NULL)
SELECT CAST(strftime(Date, '%Y%m%d') AS INTEGER) AS DateID, Date, CAST(weekofyear(Date) AS INTEGER) AS Week,
  CAST(month(Date) AS INTEGER) AS Month, CAST(quarter(Date) AS INTEGER) AS Quarter, CAST(year(Date) AS INTEGER) AS Year FROM days
