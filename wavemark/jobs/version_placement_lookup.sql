SELECT v.id AS id_version, p.placement_type_row, p.placement_type_column,
       pt.placement_type_name AS placement_type
FROM src_version v
LEFT JOIN src_position p ON v.vehicle_placement_position_id = p.id
LEFT JOIN src_placement_type pt ON p.placement_type_id = pt.id
