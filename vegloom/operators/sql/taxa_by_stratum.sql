SELECT stratum, string_agg(DISTINCT taxon, '|' ORDER BY taxon) AS taxa
FROM (${plant_records})
GROUP BY stratum
