SELECT PromoID,
  CASE WHEN regexp_full_match(regexp_replace(Discount, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(regexp_replace(Discount, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) END AS Discount,
  CASE WHEN regexp_full_match(regexp_replace(StartDate, '^\s+|\s+$', '', 'g'), '(?s)(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?') THEN try(make_date(CAST(regexp_extract(regexp_replace(StartDate, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 1) AS INT), CAST(regexp_extract(regexp_replace(StartDate, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 2) AS INT), CAST(regexp_extract(regexp_replace(StartDate, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 3) AS INT))) END AS StartDate, CASE WHEN regexp_full_match(regexp_replace(EndDate, '^\s+|\s+$', '', 'g'), '(?s)(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?') THEN try(make_date(CAST(regexp_extract(regexp_replace(EndDate, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 1) AS INT), CAST(regexp_extract(regexp_replace(EndDate, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 2) AS INT), CAST(regexp_extract(regexp_replace(EndDate, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 3) AS INT))) END AS EndDate, CampaignType FROM promo_campaigns
