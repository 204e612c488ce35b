WITH found AS (
    SELECT *, count(*) OVER (PARTITION BY survey) AS size FROM (${presences}) QUALIFY size >= 10
)
SELECT a.survey AS survey_a, b.survey AS survey_b, count(*) AS n_shared,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM found a JOIN found b ON a.taxon = b.taxon AND a.survey < b.survey
GROUP BY a.survey, b.survey, a.size, b.size
HAVING jaccard >= 0.7
