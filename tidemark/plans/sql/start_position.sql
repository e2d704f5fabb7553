-- Reading from the earliest offset: first offset and records per partition.
SELECT topic, "partition", min("offset") AS first_offset, count(DISTINCT "offset")::BIGINT AS records_read
FROM topic_records GROUP BY ALL
