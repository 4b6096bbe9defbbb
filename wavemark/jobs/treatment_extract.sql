SELECT DISTINCT id, treatment_id AS id_treatment, pv_id AS id_version, created_at AS modified_ts
FROM src_treatment
WHERE created_at > TIMESTAMP '2000-01-01 00:00:00'
