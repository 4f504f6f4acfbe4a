-- Every document's token counts and smoothed unigram score. The empty string stands for the end token.
WITH RECURSIVE checksums (doc_id, bits, state) AS (
    -- CRC-32 of the id's digits, one bit at a time.
    SELECT doc_id, 0, 4294967295 FROM documents
    UNION ALL
    SELECT doc_id, bits + 1, xor(fed >> 1, (fed & 1) * 3988292384)
    FROM (SELECT *, xor(state, if(bits % 8 = 0, ascii((doc_id::VARCHAR)[bits // 8 + 1]), 0)) AS fed FROM checksums)
    WHERE bits < 8 * length(doc_id::VARCHAR)
), lowered AS (
    SELECT doc_id, xor(state, 4294967295) % 10 = 0 AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents JOIN checksums USING (doc_id)
    WHERE bits = 8 * length(doc_id::VARCHAR)
), tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(text, '[^ \t-\r]+') || ['']) AS token FROM lowered
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (distinct_tokens + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
