-- Whole-stream word counts per source, with the seconds each word occurs in.
WITH l AS (SELECT DISTINCT * FROM socket_lines),
w AS (SELECT source, date_trunc('second', received_at) AS batch_start,
             unnest(CASE WHEN line = '' THEN ['']
                         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END) AS word
      FROM l)
SELECT source, word, count(*)::BIGINT AS n, count(DISTINCT batch_start)::BIGINT AS batches
FROM w GROUP BY ALL
