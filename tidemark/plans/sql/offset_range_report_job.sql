-- Offset ranges per 5-second batch with their report line.
WITH r AS (SELECT * FROM topic_records
           QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset"
                                      ORDER BY value IS NULL, value, key IS NULL, key, "timestamp") = 1),
g AS (SELECT (epoch_us("timestamp") - 1772409600000000) // 5000000 AS batch_id, topic, "partition",
             min("offset") AS from_offset, max("offset") + 1 AS until_offset
      FROM r GROUP BY ALL)
SELECT *, '==>>' || topic || ' ' || "partition" || ' ' || from_offset || ' ' || until_offset AS line FROM g
