WITH covers(value, cover) AS (
    VALUES ('0.1', 0.1), ('0.2', 0.2), ('0.5', 0.5),
        ('1', 3), ('2', 15), ('3', 37.5), ('4', 62.5), ('5', 87.5)
),
declared AS (
    SELECT survey, stratum, arg_min(cover, src_seq) AS declared_cover
    FROM (
        SELECT numero_releve AS survey, src_seq,
            unnest(['Strate arborée', 'Strate arbustive', 'Strate herbacée']) AS stratum,
            unnest([
                strate_arboree_recouvrement, strate_arbustive_recouvrement,
                strate_herbacee_recouvrement
            ]) AS cover
        FROM observations
    )
    GROUP BY ALL
)
SELECT survey, stratum, count(*) AS n_cells,
    100 * (1 - product(1 - cover / 100)) AS implied_cover, declared_cover
FROM (${survey_cells}) JOIN covers USING (value) JOIN declared USING (survey, stratum)
WHERE protocol = 'Relevé phytosociologique'
GROUP BY ALL
