WITH timeline AS (
    SELECT 'I' AS op, * FROM (${source_rows})
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (received_at, editor_id) FROM observation_changes
),
periods AS (
    SELECT *, count(*) FILTER (op <> 'D') OVER in_order AS version,
        lead(changed_at) OVER in_order AS valid_to
    FROM timeline
    WINDOW in_order AS (PARTITION BY src_seq ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT src_seq, version, change_id, changed_at AS valid_from, valid_to,
    * EXCLUDE (src_seq, version, change_id, changed_at, valid_to, op)
FROM periods
WHERE op <> 'D'
