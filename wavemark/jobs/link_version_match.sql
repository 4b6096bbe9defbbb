SELECT l.id AS id_link, v.id AS id_version, l.tactic_id AS id_tactic, l.module_id AS id_module
FROM src_link l
JOIN src_version v ON v.tactic_id = l.tactic_id AND v.module_id = l.module_id
