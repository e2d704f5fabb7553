-- One provenance line per record coordinate: topic--offset--offset.
SELECT DISTINCT topic, "partition", "offset", topic || '--' || "offset" || '--' || "offset" AS trace
FROM topic_records
