SELECT id AS id_link, original_url AS base_url, split_part(original_url, '/', 1) AS domain
FROM src_link
