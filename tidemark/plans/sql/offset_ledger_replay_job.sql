-- A new run from the earliest offset: its id and each log partition's offset.
SELECT (SELECT coalesce(max(run_id), 0) + 1 FROM commit_log) AS run_id, topic, "partition", max("offset") + 1 AS "offset"
FROM topic_records GROUP BY ALL
