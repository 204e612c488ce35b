SELECT stratum, stratum_pos, count(*) AS n_taxa
FROM (${taxon_axis})
GROUP BY ALL
