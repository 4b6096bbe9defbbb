SELECT DISTINCT *
FROM src_treatment
WHERE created_at > TIMESTAMP '2000-01-01 00:00:00'
