-- needs: stream_entities
SELECT PaymentMethod, PaymentStatus, CAST(count(*) AS BIGINT) AS orders, CAST(sum(TotalAmount) AS DECIMAL(20,2)) AS revenue
FROM grain GROUP BY PaymentMethod, PaymentStatus
