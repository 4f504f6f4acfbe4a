-- needs: normalize_transactions, transaction_verdicts
SELECT t.* FROM normalize_transactions t JOIN transaction_verdicts USING (response_seq) WHERE reason IS NULL
