-- needs: normalize_blocks, block_verdicts
SELECT b.* FROM normalize_blocks b JOIN block_verdicts USING (response_seq) WHERE reason IS NULL
