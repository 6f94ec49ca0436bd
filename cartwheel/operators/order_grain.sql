-- needs: stream_entities
SELECT * FROM grain
