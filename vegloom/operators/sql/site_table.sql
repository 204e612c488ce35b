-- The site table of the rows in `selected`.
SELECT
    coalesce(entries[1], '') AS numero_releve,
    coalesce(entries[2], '') AS observateurs,
    coalesce(entries[3], '') AS date_min,
    coalesce(entries[4], '') AS date_max,
    coalesce(entries[5], '') AS altitude_min,
    coalesce(entries[6], '') AS altitude_max,
    coalesce(entries[7], '') AS pente,
    coalesce(entries[8], '') AS exposition,
    coalesce(entries[9], '') AS roche_mere,
    coalesce(entries[10], '') AS topographie,
    coalesce(entries[11], '') AS type_humus,
    coalesce(entries[12], '') AS surface,
    coalesce(entries[13], '') AS recouvrement_litiere,
    coalesce(entries[14], '') AS recouvrement_solnu,
    coalesce(entries[15], '') AS strate_arboree_hauteur,
    coalesce(entries[16], '') AS strate_arboree_recouvrement,
    coalesce(entries[17], '') AS strate_arbustive_hauteur,
    coalesce(entries[18], '') AS strate_arbustive_recouvrement,
    coalesce(entries[19], '') AS strate_herbacee_hauteurmoyenne,
    coalesce(entries[20], '') AS strate_herbacee_recouvrement,
    coalesce(entries[21], '') AS strate_muscinale_recouvrementtotal,
    coalesce(entries[22], '') AS strate_muscinale_recouvrementsphaigne,
    coalesce(entries[23], '') AS type_releve
FROM (
    SELECT map_from_entries(list((attribute_pos, value))) AS entries
    FROM (${joined_attributes})
    GROUP BY survey
)
