SELECT id AS id_offer, name || '-' || description AS offer_name
FROM src_offer
