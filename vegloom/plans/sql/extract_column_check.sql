SELECT file_id, missing = [] AS accepted, array_to_string(missing, ',') AS missing_required,
    array_to_string(attributes, ',') AS attributes,
    list_unique([
        name FOR name IN names
        IF NOT list_contains(all_attributes, name) AND name NOT IN (
            '', 'unique_id_sinp', 'lb_nom', 'indice_abondance_dominance', 'strate_vegetation'
        )
    ])::BIGINT AS n_unknown
FROM (${extract_headers})
