-- Per partition: offsets covered once or more, twice or more, and the deepest cover.
WITH d AS (SELECT run_id, batch_id, topic, "partition",
                  arg_max(from_offset, committed_at) AS f, arg_max(until_offset, committed_at) AS u
           FROM commit_log GROUP BY ALL),
e AS (SELECT topic, "partition", f AS pos, 1 AS dlt FROM d UNION ALL SELECT topic, "partition", u, -1 FROM d),
s AS (SELECT topic, "partition", pos, sum(dlt) AS dlt FROM e GROUP BY ALL),
r AS (SELECT topic, "partition",
             sum(dlt) OVER (PARTITION BY topic, "partition" ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS depth,
             lead(pos) OVER (PARTITION BY topic, "partition" ORDER BY pos) - pos AS len
      FROM s)
SELECT topic, "partition",
       sum(CASE WHEN depth >= 1 THEN len ELSE 0 END)::BIGINT AS covered,
       sum(CASE WHEN depth >= 2 THEN len ELSE 0 END)::BIGINT AS reprocessed,
       coalesce(max(CASE WHEN depth >= 1 THEN depth END), 0)::BIGINT AS max_times
FROM r WHERE len > 0 GROUP BY ALL
