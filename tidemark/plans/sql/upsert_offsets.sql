-- The stored ledger with every commit applied in (run_id, batch_id) order.
WITH s AS (
  SELECT topic, "partition",
         max(CASE WHEN regexp_full_match(trim("offset"), '-?[0-9]+') THEN TRY_CAST(trim("offset") AS BIGINT) END) AS v
  FROM offset_ledger GROUP BY ALL),
k AS (SELECT topic, "partition", arg_max(until_offset, (run_id, batch_id)) AS u FROM commit_log GROUP BY ALL)
SELECT coalesce(s.topic, k.topic) AS topic, coalesce(s."partition", k."partition") AS "partition",
       CASE WHEN k.topic IS NOT NULL THEN k.u ELSE s.v END AS "offset",
       CASE WHEN k.topic IS NULL THEN 'keep' WHEN s.topic IS NOT NULL THEN 'update' ELSE 'insert' END AS action
FROM s FULL OUTER JOIN k ON s.topic = k.topic AND s."partition" = k."partition"
