-- needs: feed_checks
, present AS (SELECT DISTINCT feed FROM feed_lines WHERE feed IN ('orders', 'order_details', 'order_status_history', 'order_promotions', 'payments', 'inventory'))
SELECT p.feed, CAST(count(c.line_no) FILTER (WHERE c.failed_check IS NULL) AS BIGINT) AS accepted,
  CAST(count(c.line_no) FILTER (WHERE c.failed_check IS NOT NULL) AS BIGINT) AS rejected
FROM present p LEFT JOIN c_all c ON c.feed = p.feed GROUP BY p.feed
