WITH contents AS (
    SELECT survey, list([stratum, taxon, abundance] ORDER BY stratum, taxon) AS content
    FROM (${survey_cells})
    GROUP BY survey
    HAVING count(*) >= 5
)
SELECT survey, arg_min(survey, first_seq) OVER copies AS original,
    count(*) OVER copies AS group_size, len(content) AS n_cells
FROM contents JOIN (${survey_axis}) USING (survey)
WINDOW copies AS (PARTITION BY content)
QUALIFY group_size > 1
