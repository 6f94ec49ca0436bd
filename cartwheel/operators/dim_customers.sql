SELECT CustomerID, Name, Email, Address, CASE WHEN regexp_full_match(regexp_replace(SignupDate, '^\s+|\s+$', '', 'g'), '(?s)(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?') THEN try(make_date(CAST(regexp_extract(regexp_replace(SignupDate, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 1) AS INT), CAST(regexp_extract(regexp_replace(SignupDate, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 2) AS INT), CAST(regexp_extract(regexp_replace(SignupDate, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 3) AS INT))) END AS SignupDate FROM shop_customers
