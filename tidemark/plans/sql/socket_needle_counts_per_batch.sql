-- Lines, lines with 'a' and lines with 'b' per source and second.
WITH l AS (SELECT DISTINCT * FROM socket_lines)
SELECT source, date_trunc('second', received_at) AS batch_start,
       count(*)::BIGINT AS lines,
       count_if(contains(line, 'a'))::BIGINT AS lines_with_a,
       count_if(contains(line, 'b'))::BIGINT AS lines_with_b
FROM l GROUP BY ALL
