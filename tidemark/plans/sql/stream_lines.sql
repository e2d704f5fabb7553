-- Every line once, with the second that carried it.
SELECT DISTINCT line_id, source, received_at, date_trunc('second', received_at) AS batch_start, line
FROM socket_lines
