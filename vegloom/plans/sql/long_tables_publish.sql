WITH selected AS (SELECT 0 AS report, * FROM observations),
entries AS (
    SELECT attribute_pos AS row_pos, survey, '' AS stratum, attribute AS label, value
    FROM (${joined_attributes})
    UNION ALL
    SELECT 24 + taxon_pos, survey, stratum, taxon, value
    FROM (${survey_cells}) JOIN (${ordered_pairs}) USING (stratum, taxon)
)
SELECT survey_pos, entries.*
FROM entries JOIN (${survey_axis}) USING (survey)
WHERE value <> ''
