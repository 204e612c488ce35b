SELECT * EXCLUDE (unique_id_sinp, lb_nom, indice_abondance_dominance, strate_vegetation)
FROM (${source_rows})
