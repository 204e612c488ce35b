-- The survey attributes and their rows in the report.
SELECT unnest(names) AS attribute, generate_subscripts(names, 1) AS attribute_pos
FROM (SELECT [
    'numero_releve', 'observateurs', 'date_min', 'date_max', 'altitude_min', 'altitude_max',
    'pente', 'exposition', 'roche_mere', 'topographie', 'type_humus', 'surface',
    'recouvrement_litiere', 'recouvrement_solnu', 'strate_arboree_hauteur',
    'strate_arboree_recouvrement', 'strate_arbustive_hauteur', 'strate_arbustive_recouvrement',
    'strate_herbacee_hauteurmoyenne', 'strate_herbacee_recouvrement',
    'strate_muscinale_recouvrementtotal', 'strate_muscinale_recouvrementsphaigne', 'type_releve'
] AS names)
