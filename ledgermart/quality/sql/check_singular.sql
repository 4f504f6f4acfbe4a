-- needs: keyed_transactions
SELECT transaction_pk, tx_hash, coin_symbol, output_total_usd FROM keyed_transactions WHERE output_total_usd < 0
