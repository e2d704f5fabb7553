-- Runs of missing offsets strictly inside each partition's range.
WITH c AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
p AS (SELECT topic, "partition", lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev, "offset"
      FROM c)
SELECT topic, "partition", prev + 1 AS gap_from, "offset" AS gap_until, "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1
