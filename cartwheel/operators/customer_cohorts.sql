-- needs: stream_entities
, v AS (
  SELECT CustomerID, CAST(date_trunc('month', OrderDate) AS DATE) AS month, TotalAmount
  FROM grain WHERE CustomerID IS NOT NULL AND OrderDate IS NOT NULL
),
c AS (SELECT CustomerID, min(month) AS cohort_month FROM v GROUP BY CustomerID)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, v.month) AS INTEGER) AS months_since,
  CAST(count(DISTINCT v.CustomerID) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS orders,
  CAST(sum(v.TotalAmount) AS DECIMAL(20,2)) AS revenue
FROM v JOIN c ON c.CustomerID = v.CustomerID GROUP BY c.cohort_month, months_since
