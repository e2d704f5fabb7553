-- Stored offsets, trimmed and parsed when they are an optional minus and digits.
SELECT topic, "partition", "offset" AS raw,
       CASE WHEN regexp_full_match(trim("offset"), '-?[0-9]+') THEN TRY_CAST(trim("offset") AS BIGINT) END AS "offset",
       (CASE WHEN regexp_full_match(trim("offset"), '-?[0-9]+') THEN TRY_CAST(trim("offset") AS BIGINT) END) IS NOT NULL AS valid
FROM offset_ledger
