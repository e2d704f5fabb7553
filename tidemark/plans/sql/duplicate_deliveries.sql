-- Per partition: rows, distinct offsets, repeats, offsets delivered more than once.
WITH c AS (SELECT topic, "partition", "offset", count(*) AS n FROM topic_records GROUP BY ALL)
SELECT topic, "partition", sum(n)::BIGINT AS rows, count(*)::BIGINT AS records,
       (sum(n) - count(*))::BIGINT AS repeats, count_if(n > 1)::BIGINT AS repeated_offsets
FROM c GROUP BY ALL
