-- Consecutive commits of a partition within a run whose ranges do not meet.
WITH d AS (SELECT run_id, batch_id, topic, "partition",
                  arg_max(from_offset, committed_at) AS from_offset, arg_max(until_offset, committed_at) AS until_offset
           FROM commit_log GROUP BY ALL),
p AS (SELECT run_id, topic, "partition",
             lag(batch_id) OVER w AS prev_batch_id, batch_id,
             lag(until_offset) OVER w AS prev_until, from_offset AS next_from
      FROM d WINDOW w AS (PARTITION BY run_id, topic, "partition" ORDER BY batch_id))
SELECT run_id, topic, "partition", prev_batch_id, batch_id, prev_until, next_from,
       CASE WHEN next_from > prev_until THEN 'gap' ELSE 'overlap' END AS kind
FROM p WHERE prev_batch_id IS NOT NULL AND next_from <> prev_until
