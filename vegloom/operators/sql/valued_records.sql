-- The plant records of the rows in `selected`, each with its own cell value.
SELECT *, numero_releve AS survey, coalesce(strate_vegetation, 'Non stratifié') AS stratum,
    lb_nom AS taxon, indice_abondance_dominance AS abundance, type_releve AS protocol,
    CASE type_releve
        WHEN 'Relevé phytosociologique' THEN (${cover_code})
        WHEN 'Relevé phytocénotique' THEN '1'
        ELSE abundance
    END AS value
FROM selected
WHERE lb_nom IS NOT NULL
