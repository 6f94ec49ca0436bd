-- needs: stream_entities
SELECT * FROM e_payments
