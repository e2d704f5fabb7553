-- Complete messages: text in chunk order and when the last missing chunk arrived.
WITH f AS (SELECT message_id, chunk_no, min(sent_at) AS sent_at,
                  arg_min({'c': chunk}, (sent_at, chunk IS NULL, chunk)).c AS chunk
           FROM message_chunks GROUP BY ALL),
m AS (SELECT message_id, max(chunk_count) AS expected FROM message_chunks GROUP BY ALL),
k AS (SELECT f.*, m.expected FROM f JOIN m USING (message_id) WHERE chunk_no >= 0 AND chunk_no < expected)
SELECT message_id, coalesce(string_agg(chunk, '' ORDER BY chunk_no), '') AS text, max(sent_at) AS completed_at
FROM k GROUP BY message_id
HAVING count(DISTINCT chunk_no) = any_value(expected)
