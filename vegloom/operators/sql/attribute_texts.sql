-- Every attribute value of the rows in `selected` that have a survey, as text.
SELECT report, src_seq, numero_releve AS survey, attribute, attribute_pos,
    texts[attribute_pos] AS value
FROM (
    SELECT report, src_seq, numero_releve, [
        numero_releve,
        observateurs,
        date_min::VARCHAR,
        date_max::VARCHAR,
        altitude_min::VARCHAR,
        altitude_max::VARCHAR,
        nullif(pente::VARCHAR, 'nan'),
        exposition,
        roche_mere,
        topographie,
        type_humus,
        surface::VARCHAR,
        recouvrement_litiere::VARCHAR,
        recouvrement_solnu::VARCHAR,
        nullif(strate_arboree_hauteur::VARCHAR, 'nan'),
        strate_arboree_recouvrement::VARCHAR,
        nullif(strate_arbustive_hauteur::VARCHAR, 'nan'),
        strate_arbustive_recouvrement::VARCHAR,
        nullif(strate_herbacee_hauteurmoyenne::VARCHAR, 'nan'),
        strate_herbacee_recouvrement::VARCHAR,
        strate_muscinale_recouvrementtotal::VARCHAR,
        strate_muscinale_recouvrementsphaigne::VARCHAR,
        type_releve
    ] AS texts
    FROM selected
), (${attribute_order})
WHERE survey IS NOT NULL AND value IS NOT NULL
