SELECT *, coalesce(update_dt, created_dt) AS change_ts
FROM src_campaign
WHERE coalesce(update_dt, created_dt) > TIMESTAMP '2000-01-01 00:00:00'
