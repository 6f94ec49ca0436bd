-- needs: feed_checks
SELECT feed AS record_type, '2026' AS year, '12' AS month, '31' AS day, CAST(count(*) AS BIGINT) AS records
FROM c_all WHERE failed_check IS NULL GROUP BY feed
