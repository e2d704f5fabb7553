-- Per run: batches, commit time span, partitions, offsets committed, reruns.
WITH d AS (SELECT run_id, batch_id, topic, "partition",
                  arg_max(from_offset, committed_at) AS f, arg_max(until_offset, committed_at) AS u,
                  max(committed_at) AS committed_at, count(DISTINCT committed_at) AS writes
           FROM commit_log GROUP BY ALL)
SELECT run_id, count(DISTINCT batch_id)::BIGINT AS batches, min(committed_at) AS first_commit,
       max(committed_at) AS last_commit, count(DISTINCT (topic, "partition"))::BIGINT AS partitions,
       sum(u - f)::BIGINT AS offsets, count_if(writes > 1)::BIGINT AS recommitted
FROM d GROUP BY run_id
