-- needs: stream_entities
SELECT * FROM ship_staged
