WITH data_lines AS (
    SELECT file_id, names, missing, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (${extract_headers})
),
split_lines AS (
    SELECT *, [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS fields
    FROM data_lines
    WHERE line_no > 1 AND line <> ''
),
named AS (
    SELECT *, map_from_entries([
        (name, nullif(fields[list_position(names, name)], '')) FOR name IN list_distinct(names)
    ]) AS text
    FROM split_lines
),
judged AS (
    SELECT file_id, line_no, text, CASE
        WHEN missing <> [] THEN 'missing_columns'
        WHEN len(fields) <> len(names)
            OR NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN 'malformed'
        WHEN list_contains([
            CASE
                WHEN name IN ('date_min', 'date_max')
                    THEN regexp_full_match(text[name], '\d{4}-\d\d-\d\d')
                        AND text[name] >= '0001' AND try_cast(text[name] AS DATE) IS NOT NULL
                WHEN name IN (
                    'altitude_min', 'altitude_max', 'recouvrement_litiere',
                    'recouvrement_solnu', 'strate_arboree_recouvrement',
                    'strate_arbustive_recouvrement', 'strate_herbacee_recouvrement',
                    'strate_muscinale_recouvrementtotal',
                    'strate_muscinale_recouvrementsphaigne'
                ) THEN regexp_full_match(text[name], '-?\d+')
                    AND try_cast(text[name] AS INTEGER) IS NOT NULL
                WHEN name IN (
                    'pente', 'strate_arboree_hauteur', 'strate_arbustive_hauteur',
                    'strate_herbacee_hauteurmoyenne'
                ) THEN regexp_full_match(text[name], '-?\d+(\.\d+)?')
                    AND coalesce(isfinite(try_cast(text[name] AS DOUBLE)), false)
                WHEN name = 'surface' THEN regexp_full_match(text[name], '-?\d+(\.\d+)?')
                    AND try_cast(text[name] AS DECIMAL(10, 2)) IS NOT NULL
            END
            FOR name IN names IF text[name] IS NOT NULL
        ], false) THEN 'bad_value'
        ELSE 'ok'
    END AS status
    FROM named
)
SELECT file_id, line_no, status,
    text['unique_id_sinp'] AS unique_id_sinp,
    text['numero_releve'] AS numero_releve,
    text['observateurs'] AS observateurs,
    text['date_min']::DATE AS date_min,
    text['date_max']::DATE AS date_max,
    text['altitude_min']::INTEGER AS altitude_min,
    text['altitude_max']::INTEGER AS altitude_max,
    text['pente']::DOUBLE AS pente,
    text['exposition'] AS exposition,
    text['roche_mere'] AS roche_mere,
    text['topographie'] AS topographie,
    text['type_humus'] AS type_humus,
    text['surface']::DECIMAL(10, 2) AS surface,
    text['recouvrement_litiere']::INTEGER AS recouvrement_litiere,
    text['recouvrement_solnu']::INTEGER AS recouvrement_solnu,
    text['strate_arboree_hauteur']::DOUBLE AS strate_arboree_hauteur,
    text['strate_arboree_recouvrement']::INTEGER AS strate_arboree_recouvrement,
    text['strate_arbustive_hauteur']::DOUBLE AS strate_arbustive_hauteur,
    text['strate_arbustive_recouvrement']::INTEGER AS strate_arbustive_recouvrement,
    text['strate_herbacee_hauteurmoyenne']::DOUBLE AS strate_herbacee_hauteurmoyenne,
    text['strate_herbacee_recouvrement']::INTEGER AS strate_herbacee_recouvrement,
    text['strate_muscinale_recouvrementtotal']::INTEGER AS strate_muscinale_recouvrementtotal,
    text['strate_muscinale_recouvrementsphaigne']::INTEGER
        AS strate_muscinale_recouvrementsphaigne,
    text['type_releve'] AS type_releve,
    text['lb_nom'] AS lb_nom,
    text['indice_abondance_dominance'] AS indice_abondance_dominance,
    text['strate_vegetation'] AS strate_vegetation
FROM (SELECT file_id, line_no, status, if(status = 'ok', text, NULL) AS text FROM judged)
