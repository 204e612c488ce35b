SELECT habitat, taxon, count(*) AS n_with, n_surveys, n_with / n_surveys AS constancy, CASE
    WHEN constancy <= 0.2 THEN 'I'
    WHEN constancy <= 0.4 THEN 'II'
    WHEN constancy <= 0.6 THEN 'III'
    WHEN constancy <= 0.8 THEN 'IV'
    ELSE 'V'
END AS constancy_class,
    row_number() OVER (PARTITION BY habitat ORDER BY n_with DESC, taxon) AS taxon_pos
FROM (${labelled_presences})
GROUP BY habitat, taxon, n_surveys
