SELECT DISTINCT CAST(id_campaign AS BIGINT) AS id_campaign
FROM allowlist
