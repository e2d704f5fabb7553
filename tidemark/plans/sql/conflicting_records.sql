-- Coordinates delivered with different key, value or timestamp.
SELECT topic, "partition", "offset",
       count(DISTINCT (key, value, "timestamp"))::BIGINT AS versions, count(*)::BIGINT AS deliveries
FROM topic_records GROUP BY ALL
HAVING count(DISTINCT (key, value, "timestamp")) > 1
