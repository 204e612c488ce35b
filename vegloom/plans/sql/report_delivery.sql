-- The CSV text of every page of 250 surveys, with its size and checksum.
WITH selected AS (SELECT 0 AS report, * FROM observations),
surveys AS (SELECT survey, survey_pos, (survey_pos - 1) // 250 AS page FROM (${survey_axis})),
labels AS (SELECT page, row_pos, stratum, label FROM (${single_report})),
fields AS (
    SELECT page, row_pos, unnest([-1, 0]) AS place, unnest([stratum, label]) AS text FROM labels
    UNION ALL
    SELECT page, row_pos, survey_pos, coalesce(value, '')
    FROM labels
    JOIN surveys USING (page)
    LEFT JOIN (${long_tables_publish}) USING (survey_pos, row_pos)
),
lines AS (
    SELECT page, row_pos, string_agg(
        if(regexp_matches(text, '[",\r\n]'), '"' || replace(text, '"', '""') || '"', text),
        ',' ORDER BY place
    ) || chr(10) AS line
    FROM fields
    GROUP BY ALL
),
sheets AS (SELECT page, string_agg(line, '' ORDER BY row_pos) AS sheet FROM lines GROUP BY page),
spans AS (
    SELECT page, count(*) AS n_surveys, min_by(survey, survey_pos) AS first_survey,
        max_by(survey, survey_pos) AS last_survey
    FROM surveys
    GROUP BY page
)
SELECT page, coalesce(n_surveys, 0) AS n_surveys, first_survey, last_survey,
    strlen(sheet) AS n_bytes, sha256(sheet) AS sha256
FROM sheets LEFT JOIN spans USING (page)
