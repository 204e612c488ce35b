WITH rows AS (
    SELECT src_seq,
        translate(unique_id_sinp, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS record_id,
        row(*COLUMNS(* EXCLUDE (src_seq, unique_id_sinp))) AS content
    FROM (${source_rows})
),
ids AS (
    SELECT record_id, count(*) AS n_rows, min(src_seq) AS first_seq,
        count(DISTINCT content) AS n_contents
    FROM rows
    GROUP BY ALL
)
SELECT src_seq, record_id, CASE
    WHEN record_id IS NULL THEN 'missing'
    WHEN NOT regexp_full_match(record_id, '[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}')
        THEN 'malformed'
    WHEN n_contents > 1 THEN 'conflicting'
    WHEN n_rows > 1 THEN 'repeated'
END AS issue, n_rows, first_seq
FROM rows LEFT JOIN ids USING (record_id)
WHERE issue IS NOT NULL
