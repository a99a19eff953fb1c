-- The add-one unigram baseline; the model's own score is left out.
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id,
           coalesce(crc32_of_id % 7 = 2, true) AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS lowered
    FROM (
        -- CRC-32, one bit of the id's digits at a time.
        SELECT *, xor(4294967295, list_reduce(
            [(ascii((doc_id::TEXT)[n // 8 + 1]) >> (n % 8)) & 1 FOR n IN range(8 * length(doc_id::TEXT))],
            lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384), 4294967295)) AS crc32_of_id
        FROM documents
    )
),
tokens AS MATERIALIZED (
    SELECT row, doc_id, held_out,
           unnest(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM texts
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row, doc_id, held_out, train_tokens
