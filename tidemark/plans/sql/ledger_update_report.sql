-- What each batch's ledger upsert did per partition.
WITH r AS (SELECT * FROM topic_records
           QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset"
                                      ORDER BY value IS NULL, value, key IS NULL, key, "timestamp") = 1),
g AS (SELECT (epoch_us("timestamp") - 1772409600000000) // 5000000 AS batch_id, topic, "partition",
             max("offset") + 1 AS new_offset
      FROM r GROUP BY ALL),
p AS (SELECT *, lag(new_offset) OVER w AS prev, lag(batch_id) OVER w AS prev_batch
      FROM g WINDOW w AS (PARTITION BY topic, "partition" ORDER BY batch_id)),
s AS (SELECT topic, "partition",
             max(CASE WHEN regexp_full_match(trim("offset"), '-?[0-9]+') THEN TRY_CAST(trim("offset") AS BIGINT) END) AS v
      FROM offset_ledger GROUP BY ALL),
j AS (SELECT p.batch_id, p.topic, p."partition",
             CASE WHEN p.prev_batch IS NOT NULL OR s.topic IS NOT NULL THEN 'update' ELSE 'insert' END AS action,
             CASE WHEN p.prev_batch IS NOT NULL THEN p.prev ELSE s.v END AS old_offset, p.new_offset
      FROM p LEFT JOIN s ON p.topic = s.topic AND p."partition" = s."partition")
SELECT *, CASE WHEN action = 'update'
               THEN '~~~update ' || topic || '.part_' || "partition" || ' from ' || coalesce(old_offset::VARCHAR, 'null') || ' to ' || new_offset END AS line
FROM j
