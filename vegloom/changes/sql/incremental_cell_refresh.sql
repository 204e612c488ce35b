SELECT survey, stratum, taxon, CASE
    WHEN old.src_seq IS NULL THEN 'added'
    WHEN new.src_seq IS NULL THEN 'removed'
    WHEN old.value IS DISTINCT FROM new.value THEN 'changed'
END AS kind, old.value AS old_value, new.value AS new_value
FROM (${survey_cells}) old FULL JOIN (${current_cells}) new USING (survey, stratum, taxon)
WHERE kind IS NOT NULL
