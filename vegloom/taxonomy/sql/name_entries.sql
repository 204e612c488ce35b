-- The checklist entry that each name stands for.
SELECT taxon_name AS taxon, * EXCLUDE (taxon_name)
FROM taxon_reference
QUALIFY row_number() OVER (PARTITION BY taxon_name ORDER BY taxon_id) = 1
