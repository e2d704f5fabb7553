-- Reading each log partition from its stored offset.
WITH s AS (SELECT topic, "partition",
                  max(CASE WHEN regexp_full_match(trim("offset"), '-?[0-9]+') THEN TRY_CAST(trim("offset") AS BIGINT) END) AS v
           FROM offset_ledger GROUP BY ALL),
c AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records)
SELECT c.topic, c."partition", any_value(s.v) AS start_offset,
       count_if(s.v IS NULL OR c."offset" >= s.v)::BIGINT AS records_read,
       min(CASE WHEN s.v IS NULL OR c."offset" >= s.v THEN c."offset" END) AS first_offset_read
FROM c LEFT JOIN s ON c.topic = s.topic AND c."partition" = s."partition"
GROUP BY c.topic, c."partition"
