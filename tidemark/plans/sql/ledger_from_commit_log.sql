-- Each partition's offset from its latest commit by (run_id, batch_id).
WITH d AS (SELECT run_id, batch_id, topic, "partition", arg_max(until_offset, committed_at) AS until_offset,
                  max(committed_at) AS committed_at
           FROM commit_log GROUP BY ALL)
SELECT topic, "partition",
       arg_max(until_offset, (run_id, batch_id)) AS "offset",
       arg_max(run_id, (run_id, batch_id)) AS run_id,
       arg_max(batch_id, (run_id, batch_id)) AS batch_id,
       arg_max(committed_at, (run_id, batch_id)) AS committed_at
FROM d GROUP BY ALL
