-- Per partition profile of the records.
WITH r AS (SELECT * FROM topic_records
           QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset"
                                      ORDER BY value IS NULL, value, key IS NULL, key, "timestamp") = 1)
SELECT topic, "partition", count(*)::BIGINT AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts, count(DISTINCT key)::BIGINT AS distinct_keys,
       count_if(key IS NULL)::BIGINT AS null_keys, count_if(value IS NULL)::BIGINT AS null_values,
       count_if(octet_length(value) = 0)::BIGINT AS empty_values,
       sum(coalesce(octet_length(value), 0))::BIGINT AS value_bytes
FROM r GROUP BY ALL
