WITH requests AS (${request_tokens}),
kept AS (
    SELECT request_id, src_seq, numero_releve AS survey, lb_nom AS taxon,
        coalesce(strate_vegetation, 'Non stratifié') AS stratum
    FROM observations JOIN requests ON (${request_keeps_row})
)
SELECT request_id, 'written' AS status, count(src_seq) AS n_rows,
    count(DISTINCT survey) AS n_surveys,
    count(DISTINCT (stratum, taxon)) FILTER (taxon IS NOT NULL) AS n_pairs,
    count(DISTINCT (survey, stratum, taxon))
        FILTER (survey IS NOT NULL AND taxon IS NOT NULL) AS n_cells
FROM requests LEFT JOIN kept USING (request_id)
WHERE valid
GROUP BY request_id
UNION ALL
SELECT request_id, 'bad_date', NULL, NULL, NULL, NULL FROM requests WHERE NOT valid
