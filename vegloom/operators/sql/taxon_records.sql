SELECT src_seq, survey, taxon, abundance, stratum, protocol
FROM (${plant_records})
