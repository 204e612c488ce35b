-- Each taxon's largest cover code in each survey.
SELECT survey, taxon, max(value::DECIMAL(2, 1)) AS weight
FROM (${survey_cells})
WHERE protocol IN ('Relevé phytosociologique', 'Relevé phytocénotique')
    AND value IN ('0.1', '0.2', '0.5', '1', '2', '3', '4', '5')
GROUP BY ALL
