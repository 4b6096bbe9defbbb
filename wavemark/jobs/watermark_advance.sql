WITH first_run AS (
  SELECT 'campaign' AS "table", (SELECT count(*) FROM src_campaign WHERE coalesce(update_dt, created_dt) > TIMESTAMP '2000-01-01 00:00:00' AND coalesce(update_dt, created_dt) <= TIMESTAMP '2024-07-01 00:00:00') AS n
  UNION ALL SELECT 'tactic', (SELECT count(*) FROM src_tactic WHERE coalesce(update_dt, created_dt) > TIMESTAMP '2000-01-01 00:00:00' AND coalesce(update_dt, created_dt) <= TIMESTAMP '2024-07-01 00:00:00')
  UNION ALL SELECT 'version', (SELECT count(*) FROM src_version v LEFT JOIN src_segment_version b ON v.id = b.placementversion_id
                               WHERE coalesce(v.update_dt, v.created_dt) > TIMESTAMP '2000-01-01 00:00:00' AND coalesce(v.update_dt, v.created_dt) <= TIMESTAMP '2024-07-01 00:00:00' AND v.tactic_id NOT IN (1259, 1260, 1261, 1262, 1263, 1264, 1265, 1266, 1267, 1268, 1269, 1270, 1271, 1272, 1273, 1274, 1275, 1276, 1277, 1278, 1279, 1280, 1281, 1282, 1283, 1284, 1285, 1286))
  UNION ALL SELECT 'offer', (SELECT count(*) FROM (SELECT DISTINCT * FROM src_offer WHERE coalesce(update_dt, created_dt) > TIMESTAMP '2000-01-01 00:00:00' AND coalesce(update_dt, created_dt) <= TIMESTAMP '2024-07-01 00:00:00'))
  UNION ALL SELECT 'link', (SELECT count(*) FROM (SELECT DISTINCT l.id, v.id FROM src_link l JOIN src_version v ON v.tactic_id = l.tactic_id AND v.module_id = l.module_id
                            WHERE l.outdated_flag IS false AND l.created_ts > TIMESTAMP '2000-01-01 00:00:00' AND l.created_ts <= TIMESTAMP '2024-07-01 00:00:00'))
  UNION ALL SELECT 'treatment', (SELECT count(*) FROM (SELECT DISTINCT * FROM src_treatment WHERE created_at > TIMESTAMP '2000-01-01 00:00:00' AND created_at <= TIMESTAMP '2024-07-01 00:00:00'))
),
after_p AS (
  SELECT 'campaign' AS "table", (SELECT count(*) FROM src_campaign WHERE coalesce(update_dt, created_dt) > TIMESTAMP '2024-07-01 00:00:00') AS n
  UNION ALL SELECT 'tactic', (SELECT count(*) FROM src_tactic WHERE coalesce(update_dt, created_dt) > TIMESTAMP '2024-07-01 00:00:00')
  UNION ALL SELECT 'version', (SELECT count(*) FROM src_version v LEFT JOIN src_segment_version b ON v.id = b.placementversion_id
                               WHERE coalesce(v.update_dt, v.created_dt) > TIMESTAMP '2024-07-01 00:00:00' AND v.tactic_id NOT IN (1259, 1260, 1261, 1262, 1263, 1264, 1265, 1266, 1267, 1268, 1269, 1270, 1271, 1272, 1273, 1274, 1275, 1276, 1277, 1278, 1279, 1280, 1281, 1282, 1283, 1284, 1285, 1286))
  UNION ALL SELECT 'offer', (SELECT count(*) FROM (SELECT DISTINCT * FROM src_offer WHERE coalesce(update_dt, created_dt) > TIMESTAMP '2024-07-01 00:00:00'))
  UNION ALL SELECT 'link', (SELECT count(*) FROM (SELECT DISTINCT l.id, v.id FROM src_link l JOIN src_version v ON v.tactic_id = l.tactic_id AND v.module_id = l.module_id
                            WHERE l.outdated_flag IS false AND l.created_ts > TIMESTAMP '2024-07-01 00:00:00'))
  UNION ALL SELECT 'treatment', (SELECT count(*) FROM (SELECT DISTINCT * FROM src_treatment WHERE created_at > TIMESTAMP '2024-07-01 00:00:00'))
),
after_floor AS (
  SELECT 'campaign' AS "table", (SELECT count(*) FROM src_campaign WHERE coalesce(update_dt, created_dt) > TIMESTAMP '2000-01-01 00:00:00') AS n
  UNION ALL SELECT 'tactic', (SELECT count(*) FROM src_tactic WHERE coalesce(update_dt, created_dt) > TIMESTAMP '2000-01-01 00:00:00')
  UNION ALL SELECT 'version', (SELECT count(*) FROM src_version v LEFT JOIN src_segment_version b ON v.id = b.placementversion_id
                               WHERE coalesce(v.update_dt, v.created_dt) > TIMESTAMP '2000-01-01 00:00:00' AND v.tactic_id NOT IN (1259, 1260, 1261, 1262, 1263, 1264, 1265, 1266, 1267, 1268, 1269, 1270, 1271, 1272, 1273, 1274, 1275, 1276, 1277, 1278, 1279, 1280, 1281, 1282, 1283, 1284, 1285, 1286))
  UNION ALL SELECT 'offer', (SELECT count(*) FROM (SELECT DISTINCT * FROM src_offer WHERE coalesce(update_dt, created_dt) > TIMESTAMP '2000-01-01 00:00:00'))
  UNION ALL SELECT 'link', (SELECT count(*) FROM (SELECT DISTINCT l.id, v.id FROM src_link l JOIN src_version v ON v.tactic_id = l.tactic_id AND v.module_id = l.module_id
                            WHERE l.outdated_flag IS false AND l.created_ts > TIMESTAMP '2000-01-01 00:00:00'))
  UNION ALL SELECT 'treatment', (SELECT count(*) FROM (SELECT DISTINCT * FROM src_treatment WHERE created_at > TIMESTAMP '2000-01-01 00:00:00'))
),
runs AS (
  SELECT f."table",
         CASE WHEN f.n > 0 THEN TIMESTAMP '2024-07-01 00:00:00' ELSE TIMESTAMP '2000-01-01 00:00:00' END AS before,
         CASE WHEN f.n > 0 THEN p.n ELSE a.n END AS loaded
  FROM first_run f JOIN after_p p ON p."table" = f."table" JOIN after_floor a ON a."table" = f."table"
)
SELECT "table", before, CASE WHEN loaded > 0 THEN TIMESTAMP '2027-01-01 00:00:00' ELSE before END AS after, CAST(loaded AS BIGINT) AS loaded
FROM runs
