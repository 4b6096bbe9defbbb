SELECT v.id AS id_version, CAST(count(b.id) AS BIGINT) AS segments,
       CAST(greatest(count(b.id), 1) AS BIGINT) AS load_rows
FROM src_version v
LEFT JOIN src_segment_version b ON b.placementversion_id = v.id
GROUP BY v.id
