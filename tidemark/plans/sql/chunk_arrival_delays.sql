-- Per message: first chunk time, completion time and the delay between.
WITH f AS (SELECT message_id, chunk_no, min(sent_at) AS sent_at FROM message_chunks GROUP BY ALL),
m AS (SELECT message_id, max(chunk_count) AS expected, min(sent_at) AS first_sent_at FROM message_chunks GROUP BY ALL),
k AS (SELECT m.message_id, m.expected, m.first_sent_at,
             count(DISTINCT f.chunk_no) FILTER (WHERE f.chunk_no >= 0 AND f.chunk_no < m.expected) AS received,
             max(f.sent_at) FILTER (WHERE f.chunk_no >= 0 AND f.chunk_no < m.expected) AS last_at
      FROM m JOIN f USING (message_id) GROUP BY ALL)
SELECT message_id, expected::INTEGER AS expected, first_sent_at,
       CASE WHEN received = expected THEN last_at END AS completed_at,
       CASE WHEN received = expected THEN (epoch_us(last_at) - epoch_us(first_sent_at)) // 1000 END AS delay_ms
FROM k
