-- needs: upserted_quotes
SELECT * FROM upserted_quotes
