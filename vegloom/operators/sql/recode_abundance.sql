SELECT src_seq, survey, taxon, abundance, strate_vegetation AS stratum, protocol,
    (${cover_code}) AS code, value
FROM (${plant_records})
