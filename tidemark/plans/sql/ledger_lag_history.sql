-- Per commit: the log's end offset at commit time and how far the commit trailed it.
WITH r AS (SELECT * FROM topic_records
           QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset"
                                      ORDER BY value IS NULL, value, key IS NULL, key, "timestamp") = 1),
c AS (SELECT run_id, batch_id, topic, "partition", arg_max(until_offset, committed_at) AS committed_offset,
             max(committed_at) AS committed_at
      FROM commit_log GROUP BY ALL),
e AS (SELECT c.*, (SELECT max(r."offset") + 1 FROM r
                   WHERE r.topic = c.topic AND r."partition" = c."partition" AND r."timestamp" <= c.committed_at) AS log_end_offset
      FROM c)
SELECT run_id, batch_id, topic, "partition", committed_at, committed_offset, log_end_offset,
       log_end_offset - committed_offset AS lag
FROM e
