WITH found AS (
    SELECT survey, year(date)::INTEGER AS year, unnest(taxa) AS taxon
    FROM (${survey_facts})
    WHERE date IS NOT NULL
),
frequencies AS (
    SELECT taxon, year, count(survey) AS n_with, count(survey) / size AS frequency
    FROM (
        FROM (SELECT DISTINCT taxon FROM found),
            (SELECT year, count(DISTINCT survey) AS size FROM found GROUP BY year)
    )
    LEFT JOIN found USING (taxon, year)
    GROUP BY taxon, year, size
)
SELECT taxon, sum(n_with)::BIGINT AS n_surveys, min(year) FILTER (n_with > 0) AS first_year,
    max(year) FILTER (n_with > 0) AS last_year, avg(frequency) AS mean_frequency, CASE
        WHEN count(*) < 2 THEN NULL
        WHEN abs(regr_slope(frequency, year)) < 1e-12 THEN 0
        ELSE regr_slope(frequency, year)
    END AS slope
FROM frequencies
GROUP BY taxon
