-- Tokens of every received line by the single-space rule.
SELECT line_id,
       CASE WHEN line = '' THEN ['']
            WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(line, ' '), ' ') END AS words
FROM socket_lines
