-- The pages of each of `reports` (report, attributes, width), made from its rows in `selected`.
WITH surveys AS (
    SELECT report, numero_releve AS survey,
        row_number() OVER (PARTITION BY report ORDER BY min(src_seq)) AS survey_pos
    FROM selected
    WHERE numero_releve IS NOT NULL
    GROUP BY report, numero_releve
),
labels AS (
    SELECT report, generate_subscripts(attributes || [''], 1) AS row_pos, false AS is_taxon,
        '' AS stratum, unnest(attributes || ['']) AS label
    FROM reports
    UNION ALL
    SELECT report, len(attributes) + 1 + taxon_pos, true, stratum, taxon
    FROM reports JOIN (${ordered_pairs}) USING (report)
),
entries AS (
    SELECT report, survey, false AS is_taxon, '' AS stratum, attribute AS label, value
    FROM (${joined_attributes})
    UNION ALL
    SELECT report, survey, true, stratum, taxon, first(value ORDER BY src_seq)
    FROM (${valued_records})
    GROUP BY report, survey, stratum, taxon
)
SELECT report, coalesce((survey_pos - 1) // width, 0) AS page, row_pos, stratum, label,
    string_agg(coalesce(value, ''), '|' ORDER BY survey_pos) AS cells,
    count(survey_pos) AS n_surveys
FROM reports
JOIN labels USING (report)
LEFT JOIN surveys USING (report)
LEFT JOIN entries USING (report, survey, is_taxon, stratum, label)
GROUP BY ALL
