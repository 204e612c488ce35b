WITH RECURSIVE surveys AS (FROM (${survey_facts}) WHERE taxa <> []),
links AS (
    SELECT unnest([survey_a, survey_b]) AS reached, unnest([survey_b, survey_a]) AS next
    FROM (${similar_surveys})
    WHERE jaccard >= 0.8
),
chains AS (
    SELECT survey, survey AS reached FROM surveys
    UNION
    SELECT survey, next FROM chains JOIN links USING (reached)
)
SELECT chains.survey, first(reached ORDER BY len(taxa) DESC, reached) AS representative,
    count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.reached = chains.survey) AS n_links
FROM chains JOIN surveys ON surveys.survey = reached
GROUP BY chains.survey
