-- needs: ingest_chain
SELECT * FROM ingest_chain
