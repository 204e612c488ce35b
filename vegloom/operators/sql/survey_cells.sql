SELECT survey, stratum, taxon, src_seq, abundance, protocol, value
FROM (${plant_records})
WHERE survey IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY survey, stratum, taxon ORDER BY src_seq) = 1
