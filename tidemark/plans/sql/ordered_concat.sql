-- Each message's first chunk arrivals joined in chunk order.
WITH f AS (SELECT message_id, chunk_no, arg_min({'c': chunk}, (sent_at, chunk IS NULL, chunk)).c AS chunk
           FROM message_chunks GROUP BY ALL)
SELECT message_id, count(*)::BIGINT AS chunks, coalesce(string_agg(chunk, '' ORDER BY chunk_no), '') AS text
FROM f GROUP BY ALL
