SELECT CAST(id AS BIGINT) AS id_campaign, name AS campaign_name, audience AS audience_desc,
       '' AS primary_objective, current_status AS status,
       planned_start_dt AS planned_start_dte, planned_end_dt AS planned_end_dte,
       actual_start_dt AS actual_start_dte, actual_end_dt AS actual_end_dte,
       coalesce(update_dt, created_dt) AS modified_ts
FROM src_campaign
WHERE coalesce(update_dt, created_dt) > TIMESTAMP '2000-01-01 00:00:00'
