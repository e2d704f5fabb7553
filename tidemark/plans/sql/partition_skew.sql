-- Per topic: partitions, records, largest partition, mean and max over mean.
WITH c AS (SELECT topic, "partition", count(DISTINCT "offset") AS n FROM topic_records GROUP BY ALL)
SELECT topic, count(*)::BIGINT AS partitions, sum(n)::BIGINT AS records, max(n)::BIGINT AS max_records,
       sum(n) / count(*) AS mean_records, max(n) / (sum(n) / count(*)) AS skew
FROM c GROUP BY ALL
