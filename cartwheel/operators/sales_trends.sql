-- needs: stream_entities
, g AS (SELECT * FROM grain WHERE OrderDate IS NOT NULL),
p AS (
  SELECT 'week' AS grain, CAST(date_trunc('week', OrderDate) AS DATE) AS period_start, TotalAmount FROM g
  UNION ALL SELECT 'month', CAST(date_trunc('month', OrderDate) AS DATE), TotalAmount FROM g
  UNION ALL SELECT 'quarter', CAST(date_trunc('quarter', OrderDate) AS DATE), TotalAmount FROM g
  UNION ALL SELECT 'year', CAST(date_trunc('year', OrderDate) AS DATE), TotalAmount FROM g
)
SELECT grain, period_start, CAST(count(*) AS BIGINT) AS orders, CAST(sum(TotalAmount) AS DECIMAL(20,2)) AS revenue FROM p GROUP BY grain, period_start
