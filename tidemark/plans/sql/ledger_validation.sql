-- Stored rows with the first reason they cannot be trusted.
WITH p AS (
  SELECT topic, "partition", "offset" AS raw,
         CASE WHEN regexp_full_match(trim("offset"), '-?[0-9]+') THEN TRY_CAST(trim("offset") AS BIGINT) END AS v,
         count(*) OVER (PARTITION BY topic, "partition") AS n
  FROM offset_ledger),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_records GROUP BY ALL)
SELECT p.topic, p."partition", raw, v AS "offset",
       CASE WHEN v IS NULL THEN 'unparseable'
            WHEN n > 1 THEN 'duplicate_key'
            WHEN e.end_offset IS NULL THEN 'unknown_partition'
            WHEN v > e.end_offset THEN 'ahead_of_log' END AS reason
FROM p LEFT JOIN e ON p.topic = e.topic AND p."partition" = e."partition"
