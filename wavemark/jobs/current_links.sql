SELECT *
FROM src_link
WHERE outdated_flag IS false AND created_ts > TIMESTAMP '2000-01-01 00:00:00'
