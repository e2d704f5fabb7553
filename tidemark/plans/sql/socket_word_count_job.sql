-- Word counts per source and one-second batch.
WITH l AS (SELECT DISTINCT * FROM socket_lines),
w AS (SELECT source, date_trunc('second', received_at) AS batch_start,
             unnest(CASE WHEN line = '' THEN ['']
                         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END) AS word
      FROM l)
SELECT source, batch_start, word, count(*)::BIGINT AS n FROM w GROUP BY ALL
