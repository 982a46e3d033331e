SELECT unnest([nutzer_id_1, nutzer_id_2]) AS one, unnest([nutzer_id_2, nutzer_id_1]) AS other, zustand
FROM (${load_friendships})
