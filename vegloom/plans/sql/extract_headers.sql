-- Each extract with its lines and what its header has and lacks.
SELECT *,
    [
        name FOR name IN [
            'unique_id_sinp', 'numero_releve', 'type_releve', 'lb_nom',
            'indice_abondance_dominance', 'strate_vegetation'
        ] IF NOT list_contains(names, name)
    ] AS missing,
    [name FOR name IN all_attributes IF list_contains(names, name)] AS attributes
FROM (
    SELECT *, regexp_split_to_array(content, '\r?\n') AS lines,
        split(regexp_replace(split_part(content, chr(10), 1), '^\x{FEFF}|\r$', '', 'g'), ',')
            AS names
    FROM extract_files
), (SELECT list(attribute ORDER BY attribute_pos) AS all_attributes FROM (${attribute_order}))
