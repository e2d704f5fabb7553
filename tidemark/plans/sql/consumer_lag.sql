-- Per log partition: end of the log, stored offset, lag and records pending.
WITH s AS (
  SELECT topic, "partition",
         max(CASE WHEN regexp_full_match(trim("offset"), '-?[0-9]+') THEN TRY_CAST(trim("offset") AS BIGINT) END) AS stored_offset
  FROM offset_ledger GROUP BY ALL),
c AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records)
SELECT c.topic, c."partition", max(c."offset") + 1 AS end_offset, any_value(s.stored_offset) AS stored_offset,
       max(c."offset") + 1 - any_value(s.stored_offset) AS lag,
       count_if(s.stored_offset IS NULL OR c."offset" >= s.stored_offset)::BIGINT AS pending
FROM c LEFT JOIN s ON c.topic = s.topic AND c."partition" = s."partition"
GROUP BY c.topic, c."partition"
