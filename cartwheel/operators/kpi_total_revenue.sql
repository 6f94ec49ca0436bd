-- needs: stream_entities
SELECT CAST(sum(TotalAmount) AS DECIMAL(20,2)) AS total_revenue FROM grain
