WITH selected AS (
    SELECT 'old' AS report, * FROM observations
    UNION ALL BY NAME
    SELECT 'new' AS report, * FROM (${observation_upsert})
)
SELECT survey, attribute, value,
    CASE WHEN old_seq IS NULL THEN 'added' WHEN new_seq IS NULL THEN 'removed' ELSE 'moved' END AS kind,
    old_seq, new_seq
FROM (
    SELECT survey, attribute, value, min(src_seq) FILTER (report = 'old') AS old_seq,
        min(src_seq) FILTER (report = 'new') AS new_seq
    FROM (${attribute_texts})
    GROUP BY ALL
)
WHERE old_seq IS DISTINCT FROM new_seq
