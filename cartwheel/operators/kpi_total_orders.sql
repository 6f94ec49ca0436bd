-- needs: stream_entities
SELECT CAST(count(DISTINCT OrderID) AS BIGINT) AS total_orders FROM grain
