-- The ledger after consuming the whole log from the earliest offset.
WITH e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_records GROUP BY ALL),
s AS (SELECT topic, "partition",
             max(CASE WHEN regexp_full_match(trim("offset"), '-?[0-9]+') THEN TRY_CAST(trim("offset") AS BIGINT) END) AS v
      FROM offset_ledger GROUP BY ALL)
SELECT coalesce(e.topic, s.topic) AS topic, coalesce(e."partition", s."partition") AS "partition",
       CASE WHEN e.topic IS NOT NULL THEN e.end_offset ELSE s.v END AS "offset"
FROM e FULL OUTER JOIN s ON e.topic = s.topic AND e."partition" = s."partition"
