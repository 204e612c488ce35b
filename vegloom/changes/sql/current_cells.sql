-- The cells of the observations after all changes.
WITH selected AS (${observation_upsert})
SELECT survey, stratum, taxon, min(src_seq) AS src_seq, first(value ORDER BY src_seq) AS value
FROM (${valued_records})
WHERE survey IS NOT NULL
GROUP BY ALL
