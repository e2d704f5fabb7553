-- Stored offsets parsed, with the reason those that do not parse fail.
WITH p AS (
  SELECT topic, "partition", "offset" AS raw,
         CASE WHEN regexp_full_match(trim("offset"), '-?[0-9]+') THEN TRY_CAST(trim("offset") AS BIGINT) END AS v
  FROM offset_ledger)
SELECT topic, "partition", raw, v AS "offset",
       CASE WHEN raw IS NULL THEN 'null'
            WHEN trim(raw) = '' THEN 'empty'
            WHEN v IS NULL THEN 'malformed' END AS error
FROM p
