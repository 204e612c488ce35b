WITH weights AS (${taxon_weights}),
sites AS (FROM (${survey_points}) SEMI JOIN weights USING (survey)),
pairs AS (
    SELECT a.survey AS survey_a, b.survey AS survey_b,
        sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS distance_m
    FROM sites a JOIN sites b ON a.survey < b.survey
    WHERE distance_m <= 250
)
SELECT survey_a, survey_b, distance_m, count(a + b) AS n_shared,
    sum(abs(coalesce(a, 0) - coalesce(b, 0))) / (sum(a) + sum(b)) AS dissimilarity
FROM (SELECT pairs.*, taxon, weight AS a FROM pairs JOIN weights ON survey = survey_a)
FULL JOIN (SELECT pairs.*, taxon, weight AS b FROM pairs JOIN weights ON survey = survey_b)
    USING (survey_a, survey_b, distance_m, taxon)
GROUP BY ALL
