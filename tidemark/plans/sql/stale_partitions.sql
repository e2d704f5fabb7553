-- Log partitions whose latest commit is more than 10 minutes before their last record.
WITH r AS (SELECT * FROM topic_records
           QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset"
                                      ORDER BY value IS NULL, value, key IS NULL, key, "timestamp") = 1),
l AS (SELECT topic, "partition", max("timestamp") AS last_record_ts FROM r GROUP BY ALL),
k AS (SELECT topic, "partition", max(committed_at) AS last_commit_ts FROM commit_log GROUP BY ALL)
SELECT l.topic, l."partition", last_record_ts, last_commit_ts,
       (epoch_us(last_record_ts) - epoch_us(last_commit_ts)) // 1000000 AS behind_seconds
FROM l LEFT JOIN k ON l.topic = k.topic AND l."partition" = k."partition"
WHERE last_commit_ts IS NULL OR epoch_us(last_record_ts) - epoch_us(last_commit_ts) > 600000000
