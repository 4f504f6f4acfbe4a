-- needs: upserted_quotes
SELECT * EXCLUDE (response_seq) FROM upserted_quotes
