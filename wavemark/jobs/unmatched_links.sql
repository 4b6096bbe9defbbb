SELECT l.id AS id_link, l.tactic_id AS id_tactic, l.module_id AS id_module, l.created_ts
FROM src_link l
WHERE l.outdated_flag IS false AND l.created_ts > TIMESTAMP '2000-01-01 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM src_version v WHERE v.tactic_id = l.tactic_id AND v.module_id = l.module_id)
