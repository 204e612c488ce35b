WITH selected AS (SELECT 0 AS report, * FROM observations)
SELECT stratum, taxon, stratum_pos, taxon_pos, count(DISTINCT survey) AS n_surveys
FROM (${ordered_pairs}) JOIN (${valued_records}) USING (stratum, taxon)
GROUP BY ALL
