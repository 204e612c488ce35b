SELECT * EXCLUDE (version, change_id, valid_from, valid_to), change_id AS last_change_id
FROM (${observation_history})
WHERE valid_to IS NULL
