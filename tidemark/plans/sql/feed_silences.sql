-- Per feed, stretches longer than 60 seconds with no line received.
WITH t AS (SELECT DISTINCT source, received_at FROM socket_lines),
p AS (SELECT source, lag(received_at) OVER (PARTITION BY source ORDER BY received_at) AS silent_from,
             received_at AS silent_until
      FROM t)
SELECT source, silent_from, silent_until, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS seconds
FROM p WHERE epoch_us(silent_until) - epoch_us(silent_from) > 60000000
