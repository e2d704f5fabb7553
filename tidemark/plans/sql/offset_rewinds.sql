-- Commits whose until offset is below the partition's previous commit.
WITH d AS (SELECT run_id, batch_id, topic, "partition", arg_max(until_offset, committed_at) AS until_offset
           FROM commit_log GROUP BY ALL),
p AS (SELECT topic, "partition", run_id, batch_id,
             lag(until_offset) OVER (PARTITION BY topic, "partition" ORDER BY run_id, batch_id) AS previous_offset,
             until_offset AS new_offset
      FROM d)
SELECT topic, "partition", run_id, batch_id, previous_offset, new_offset, previous_offset - new_offset AS "drop"
FROM p WHERE new_offset < previous_offset
