-- For the last batch of the last run: old and new offset, insert or update.
WITH r AS (SELECT max(run_id) AS run_id FROM commit_log),
b AS (SELECT max(batch_id) AS batch_id FROM commit_log WHERE run_id = (SELECT run_id FROM r)),
g AS (SELECT topic, "partition", max(until_offset) AS new_offset FROM commit_log
      WHERE run_id = (SELECT run_id FROM r) AND batch_id = (SELECT batch_id FROM b) GROUP BY ALL),
s AS (SELECT topic, "partition",
             max(CASE WHEN regexp_full_match(trim("offset"), '-?[0-9]+') THEN TRY_CAST(trim("offset") AS BIGINT) END) AS v
      FROM offset_ledger GROUP BY ALL)
SELECT g.topic, g."partition", s.v AS old_offset, g.new_offset,
       CASE WHEN s.topic IS NOT NULL THEN 'update' ELSE 'insert' END AS action
FROM g LEFT JOIN s ON g.topic = s.topic AND g."partition" = s."partition"
