WITH requests AS (${request_tokens}),
old AS (
    SELECT request_id, src_seq, o AS content
    FROM (${source_rows}) o JOIN requests ON (${request_keeps_row})
),
new AS (
    SELECT request_id, src_seq, o AS content
    FROM (SELECT * EXCLUDE (last_change_id) FROM (${observation_upsert})) o
    JOIN requests ON (${request_keeps_row})
),
differences AS (
    SELECT request_id, old.src_seq IS NOT NULL AS was_kept, new.src_seq IS NOT NULL AS is_kept
    FROM old FULL JOIN new USING (request_id, src_seq)
    WHERE old.content IS DISTINCT FROM new.content
)
SELECT request_id, count(*) FILTER (NOT was_kept) AS n_entered,
    count(*) FILTER (NOT is_kept) AS n_left, count(*) FILTER (was_kept AND is_kept) AS n_altered,
    count(was_kept) > 0 AS stale
FROM requests LEFT JOIN differences USING (request_id)
WHERE valid
GROUP BY ALL
