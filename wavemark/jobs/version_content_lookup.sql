SELECT v.id AS id_version, cg.id AS id_content_group, cg.offer_id AS id_offer
FROM src_version v
LEFT JOIN src_module m ON v.module_id = m.id
LEFT JOIN src_content_group cg ON m.content_group_id = cg.id
