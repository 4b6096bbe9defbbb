SELECT id AS id_version, tactic_id AS id_tactic,
       CASE WHEN tactic_id IS NULL THEN 'null_tactic' ELSE 'excluded' END AS reason
FROM src_version
WHERE tactic_id IS NULL OR tactic_id IN (1259, 1260, 1261, 1262, 1263, 1264, 1265, 1266, 1267, 1268, 1269, 1270, 1271, 1272, 1273, 1274, 1275, 1276, 1277, 1278, 1279, 1280, 1281, 1282, 1283, 1284, 1285, 1286)
