-- Distinct offsets and distinct non-null keys per partition, counted exactly.
SELECT topic, "partition", count(DISTINCT "offset")::BIGINT AS records, count(DISTINCT key)::DOUBLE AS distinct_keys
FROM topic_records GROUP BY ALL
