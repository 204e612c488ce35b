SELECT min(src_seq) AS first_seq, survey, taxon, abundance, stratum, protocol
FROM (${plant_records})
GROUP BY survey, taxon, abundance, strate_vegetation, stratum, protocol
