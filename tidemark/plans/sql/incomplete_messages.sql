-- Messages missing chunk numbers, with the numbers missing.
WITH m AS (SELECT message_id, max(chunk_count) AS expected, list(DISTINCT chunk_no) AS seen
           FROM message_chunks GROUP BY ALL),
x AS (SELECT message_id, expected,
             len(list_filter(seen, lambda n: n >= 0 AND n < expected)) AS received,
             list_sort(list_filter(range(0, expected), lambda n: NOT list_contains(seen, n))) AS missing
      FROM m)
SELECT message_id, expected::INTEGER AS expected, received::INTEGER AS received, missing::INTEGER[] AS missing_chunks
FROM x WHERE len(missing) > 0
