-- Per 5-second batch of the keyed state topic: keys inserted, updated, deleted.
WITH r AS (SELECT * FROM topic_records WHERE topic = 'account-state'
           QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset"
                                      ORDER BY value IS NULL, value, key IS NULL, key, "timestamp") = 1),
k AS (SELECT key, value IS NOT NULL AS live, "timestamp",
             coalesce(lag(value IS NOT NULL) OVER (PARTITION BY key ORDER BY "timestamp", "partition", "offset"), false) AS before
      FROM r WHERE key IS NOT NULL)
SELECT (epoch_us("timestamp") - 1772409600000000) // 5000000 AS batch_id,
       count_if(live AND NOT before)::BIGINT AS inserted,
       count_if(live AND before)::BIGINT AS updated,
       count_if(NOT live AND before)::BIGINT AS deleted
FROM k GROUP BY ALL
