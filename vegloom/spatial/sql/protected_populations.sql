WITH RECURSIVE finds AS (
    SELECT taxon, survey, x, y
    FROM (${presences}) JOIN (${name_entries}) USING (taxon) JOIN (${survey_points}) USING (survey)
    WHERE watch_status = 'protected'
),
links AS (
    SELECT taxon, a.survey AS reached, b.survey AS next
    FROM finds a JOIN finds b USING (taxon)
    WHERE (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 1000 ** 2
),
chains AS (
    SELECT taxon, survey, survey AS reached FROM finds
    UNION
    SELECT taxon, survey, next FROM chains JOIN links USING (taxon, reached)
)
SELECT taxon, first_survey, count(*) AS n_surveys, avg(x) AS centre_x, avg(y) AS centre_y
FROM finds
JOIN (SELECT taxon, survey, min(reached) AS first_survey FROM chains GROUP BY ALL)
    USING (taxon, survey)
GROUP BY ALL
