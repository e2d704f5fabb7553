-- Records, value bytes and partitions per 5-second batch and topic.
WITH r AS (SELECT * FROM topic_records
           QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset"
                                      ORDER BY value IS NULL, value, key IS NULL, key, "timestamp") = 1)
SELECT (epoch_us("timestamp") - 1772409600000000) // 5000000 AS batch_id, topic,
       count(*)::BIGINT AS records, sum(coalesce(octet_length(value), 0))::BIGINT AS value_bytes,
       count(DISTINCT "partition")::BIGINT AS partitions
FROM r GROUP BY ALL
