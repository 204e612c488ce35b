WITH located AS (FROM (${survey_facts}) JOIN (${survey_points}) USING (survey) WHERE taxa <> []),
finds AS (
    SELECT taxon, square_x, square_y, count(*) AS n_with, max(date) AS last_seen
    FROM (SELECT *, unnest(taxa) AS taxon FROM located)
    GROUP BY ALL
)
SELECT taxon, square_x, square_y, n_with, count(*) AS n_surveys, last_seen,
    if(last_seen IS NULL, NULL, count(*) FILTER (date > last_seen)) AS n_since
FROM finds JOIN located USING (square_x, square_y)
GROUP BY taxon, square_x, square_y, n_with, last_seen
