WITH surveys AS (
    SELECT survey, survey_pos, count(*) FILTER (value <> '') AS n_filled
    FROM (${survey_axis}) LEFT JOIN (${survey_cells}) USING (survey)
    GROUP BY ALL
)
SELECT coalesce((survey_pos - 1) // 250, 0) AS page,
    arg_min(survey, survey_pos) AS first_survey, arg_max(survey, survey_pos) AS last_survey,
    count(survey) AS n_surveys, n_rows, coalesce(sum(n_filled), 0)::BIGINT AS n_filled
FROM (SELECT 24 + count(*) AS n_rows FROM (${taxon_axis}))
LEFT JOIN surveys ON true
GROUP BY ALL
