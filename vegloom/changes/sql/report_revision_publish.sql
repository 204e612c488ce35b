WITH selected AS (
    SELECT 'old' AS report, * FROM (${source_rows})
    UNION ALL BY NAME
    SELECT 'new' AS report, * FROM (${observation_upsert})
),
fields AS (
    SELECT report, 'header' AS part, survey, '' AS stratum, attribute AS label, value
    FROM (${joined_attributes})
    UNION ALL
    SELECT report, 'matrix', survey, stratum, taxon, first(value ORDER BY src_seq)
    FROM (${valued_records})
    GROUP BY report, survey, stratum, taxon
),
compared AS (
    SELECT part, survey, stratum, label,
        max(value) FILTER (report = 'old') AS old_value,
        max(value) FILTER (report = 'new') AS new_value
    FROM fields
    WHERE survey IS NOT NULL AND value <> ''
    GROUP BY ALL
)
SELECT part, survey, stratum, label, CASE
    WHEN old_value IS NULL THEN 'added'
    WHEN new_value IS NULL THEN 'removed'
    ELSE 'changed'
END AS kind, old_value, new_value
FROM compared
WHERE old_value IS DISTINCT FROM new_value
