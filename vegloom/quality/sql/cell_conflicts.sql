SELECT survey, stratum, taxon, first(value ORDER BY src_seq) AS kept_value,
    last(value ORDER BY src_seq) AS last_value, count(DISTINCT [value]) AS n_values,
    count(*) AS n_rows
FROM (${plant_records})
WHERE survey IS NOT NULL
GROUP BY ALL
HAVING n_values > 1
