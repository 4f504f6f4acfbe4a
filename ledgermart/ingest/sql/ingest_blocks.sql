-- needs: loaded_blocks
SELECT * EXCLUDE (response_seq, record_pos)
FROM (FROM loaded_blocks UNION ALL BY NAME FROM stored_blocks)
QUALIFY row_number() OVER (
    PARTITION BY block_id, coin_symbol ORDER BY response_seq DESC NULLS LAST, record_pos DESC
) = 1
