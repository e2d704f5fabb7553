-- One row per record coordinate: least value, then least key, nulls last.
SELECT topic, "partition", "offset", key, value, "timestamp",
       count(*) OVER (PARTITION BY topic, "partition", "offset") AS deliveries
FROM topic_records
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset"
                           ORDER BY value IS NULL, value, key IS NULL, key, "timestamp") = 1
