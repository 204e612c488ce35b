SELECT o.src_seq, CASE
    WHEN lb_nom IS NULL THEN 'no_taxon'
    WHEN numero_releve IS NULL THEN 'no_survey'
    WHEN o.src_seq = c.src_seq THEN 'used'
    WHEN indice_abondance_dominance IS NOT DISTINCT FROM abundance
        AND type_releve IS NOT DISTINCT FROM protocol THEN 'repeat'
    ELSE 'overridden'
END AS fate, c.src_seq AS used_seq
FROM observations o
LEFT JOIN (${survey_cells}) c
    ON survey = numero_releve AND taxon = lb_nom
    AND stratum = coalesce(strate_vegetation, 'Non stratifié')
