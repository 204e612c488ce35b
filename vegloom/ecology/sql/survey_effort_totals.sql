SELECT (3 - bit_count(grouping(survey_year, protocol, stratum)))::INTEGER AS depth,
    survey_year, protocol, stratum, count(*) AS n_rows,
    count(DISTINCT numero_releve) AS n_surveys, count(DISTINCT lb_nom) AS n_taxa
FROM (
    SELECT *, coalesce(year(date_min), 0)::INTEGER AS survey_year,
        coalesce(type_releve, '') AS protocol,
        coalesce(strate_vegetation, 'Non stratifié') AS stratum
    FROM observations
)
GROUP BY ROLLUP (survey_year, protocol, stratum)
HAVING count(*) > 0
