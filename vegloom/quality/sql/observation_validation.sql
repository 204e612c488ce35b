FROM (
    SELECT src_seq, unnest([
        if(coalesce(trim(numero_releve, ' '), '') = '', 'no_survey', NULL),
        if(coalesce(trim(lb_nom, ' '), '') = '', 'no_taxon', NULL),
        if(date_max < date_min, 'date_order', NULL),
        if(altitude_max < altitude_min, 'altitude_order', NULL),
        if(least(altitude_min, altitude_max) < 0 OR greatest(altitude_min, altitude_max) > 5000,
            'altitude_range', NULL),
        if(pente NOT BETWEEN 0 AND 90 AND NOT isnan(pente), 'slope_range', NULL),
        if(list_min(covers) < 0 OR list_max(covers) > 100, 'cover_range', NULL),
        if(surface <= 0, 'area', NULL)
    ]) AS rule, numero_releve AS survey
    FROM (SELECT *, [*COLUMNS('recouvrement')] AS covers FROM observations)
)
WHERE rule IS NOT NULL
