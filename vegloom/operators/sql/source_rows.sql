-- The observations without the columns that the export ignores.
SELECT
    src_seq, unique_id_sinp, numero_releve, observateurs, date_min, date_max, altitude_min,
    altitude_max, pente, exposition, roche_mere, topographie, type_humus, surface,
    recouvrement_litiere, recouvrement_solnu, strate_arboree_hauteur,
    strate_arboree_recouvrement, strate_arbustive_hauteur, strate_arbustive_recouvrement,
    strate_herbacee_hauteurmoyenne, strate_herbacee_recouvrement,
    strate_muscinale_recouvrementtotal, strate_muscinale_recouvrementsphaigne, type_releve,
    lb_nom, indice_abondance_dominance, strate_vegetation
FROM observations
