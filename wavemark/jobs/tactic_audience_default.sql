SELECT id AS id_tactic,
       CASE WHEN audience_criteria IS NULL THEN 'Members with upcoming arrivals at the ' || brand_name
            ELSE audience_criteria END AS audience_desc
FROM src_tactic
