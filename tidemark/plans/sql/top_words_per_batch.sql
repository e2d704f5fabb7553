-- The ten most frequent words per source and second, ties by word.
WITH l AS (SELECT DISTINCT * FROM socket_lines),
w AS (SELECT source, date_trunc('second', received_at) AS batch_start,
             unnest(CASE WHEN line = '' THEN ['']
                         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END) AS word
      FROM l),
c AS (SELECT source, batch_start, word, count(*)::BIGINT AS n FROM w GROUP BY ALL)
SELECT source, batch_start,
       CAST(row_number() OVER (PARTITION BY source, batch_start ORDER BY n DESC, word) AS INTEGER) AS rank,
       word, n
FROM c
QUALIFY rank <= 10
