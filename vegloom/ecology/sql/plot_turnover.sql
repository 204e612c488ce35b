WITH plots AS (
    SELECT numero_releve AS survey, arg_max(plot_code, location_id) AS plot_code
    FROM survey_locations
    WHERE plot_code IS NOT NULL
    GROUP BY ALL
),
visits AS (
    SELECT *, lag(s) OVER (PARTITION BY plot_code ORDER BY date, survey) AS previous
    FROM (${survey_facts}) s JOIN plots USING (survey)
    WHERE date IS NOT NULL AND taxa <> []
)
SELECT survey, plot_code, previous.survey AS previous_survey,
    (date - previous.date)::INTEGER AS days_between,
    len(list_intersect(taxa, previous.taxa)) AS n_kept, len(taxa) - n_kept AS n_gained,
    len(previous.taxa) - n_kept AS n_lost,
    (n_gained + n_lost) / (n_kept + n_gained + n_lost) AS turnover
FROM visits
WHERE previous.survey IS NOT NULL
