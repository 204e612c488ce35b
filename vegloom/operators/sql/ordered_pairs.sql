-- The matrix rows of each report in `selected`.
WITH pairs AS (SELECT DISTINCT report, stratum, taxon FROM (${valued_records})),
strata AS (
    SELECT report, stratum, row_number() OVER (
        PARTITION BY report
        ORDER BY
            list_position(
                ['Strate arborée', 'Strate arbustive', 'Strate herbacée', 'Non stratifié'], stratum
            ) NULLS LAST,
            list(taxon ORDER BY taxon),
            stratum
    ) AS stratum_pos
    FROM pairs
    GROUP BY report, stratum
)
SELECT *, row_number() OVER (PARTITION BY report ORDER BY stratum_pos, taxon) AS taxon_pos
FROM pairs JOIN strata USING (report, stratum)
