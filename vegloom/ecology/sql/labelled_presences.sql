-- The presences of the surveys that have a habitat, with the size of that habitat.
SELECT survey, taxon, habitat, count(DISTINCT survey) OVER (PARTITION BY habitat) AS n_surveys
FROM (${presences})
JOIN (
    SELECT numero_releve AS survey, arg_max(habitat_code, label_id) AS habitat
    FROM habitat_labels
    GROUP BY ALL
) USING (survey)
