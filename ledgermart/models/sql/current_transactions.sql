-- needs: keyed_transactions
SELECT *, tx_time::DATE AS tx_date FROM keyed_transactions WHERE coin_symbol IS NOT NULL AND tx_hash IS NOT NULL
