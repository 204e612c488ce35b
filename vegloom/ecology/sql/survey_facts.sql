-- Every survey with its date, altitude and taxa.
SELECT numero_releve AS survey, arg_min(date_min, src_seq) AS date,
    arg_min(altitude_min, src_seq) FILTER (altitude_min BETWEEN 0 AND 5000) AS altitude,
    list_distinct(list(lb_nom)) AS taxa
FROM observations
WHERE numero_releve IS NOT NULL
GROUP BY ALL
