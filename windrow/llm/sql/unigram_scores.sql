-- All of language_model_scores but the network's own score. The empty word is the end token.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (
        -- CRC-32, bit by bit, of the id's digits.
        SELECT *, xor(4294967295, list_reduce(
            list_transform(split(doc_id::VARCHAR, ''), lambda digit: ascii(digit)::BIGINT),
            lambda crc, byte: list_reduce(
                range(8), lambda state, step: xor(state >> 1, (state & 1) * 3988292384), xor(crc, byte)),
            4294967295)) % 7 = 2 AS held_out
        FROM documents)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
