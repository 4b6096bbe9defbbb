SELECT l.id AS id_link, v.id AS id_version, l.created_ts AS link_created_ts,
       v.created_dt AS version_created_dt
FROM src_link l
JOIN src_version v ON v.tactic_id = l.tactic_id AND v.module_id = l.module_id
WHERE l.outdated_flag IS false AND l.created_ts > TIMESTAMP '2000-01-01 00:00:00' AND l.created_ts <= TIMESTAMP '2024-07-01 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM src_version e
                  WHERE e.created_dt <= TIMESTAMP '2024-07-01 00:00:00' AND e.tactic_id = l.tactic_id AND e.module_id = l.module_id)
