-- Per log partition: records beyond the latest committed offset.
WITH k AS (SELECT topic, "partition", arg_max(until_offset, (run_id, batch_id)) AS committed_offset
           FROM commit_log GROUP BY ALL),
c AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records)
SELECT c.topic, c."partition", max(c."offset") + 1 AS end_offset, any_value(k.committed_offset) AS committed_offset,
       count_if(k.committed_offset IS NULL OR c."offset" >= k.committed_offset)::BIGINT AS uncommitted,
       max(c."offset") + 1 - any_value(k.committed_offset) AS lag
FROM c LEFT JOIN k ON c.topic = k.topic AND c."partition" = k."partition"
GROUP BY c.topic, c."partition"
