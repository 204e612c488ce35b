WITH counts AS (
    SELECT habitat, taxon, n_with AS n_in, n_surveys AS h,
        (sum(n_with) OVER (PARTITION BY taxon))::BIGINT AS n_all,
        (SELECT count(DISTINCT survey) FROM (${labelled_presences})) AS n
    FROM (${synoptic_table})
)
SELECT habitat, taxon, n_in, n_all,
    (n * n_in - h * n_all) / sqrt(h::DOUBLE * n_all * (n - h) * (n - n_all)) AS phi,
    row_number() OVER (PARTITION BY habitat ORDER BY round(phi, 9) DESC, taxon) AS fidelity_pos
FROM counts
WHERE n * n_in > h * n_all AND n_in >= 3
