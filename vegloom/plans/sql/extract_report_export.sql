WITH selected AS (
    SELECT file_id AS report, line_no AS src_seq, * FROM (${extract_ingest}) WHERE status = 'ok'
),
reports AS (
    SELECT file_id AS report, attributes, NULL::BIGINT AS width
    FROM (${extract_headers})
    WHERE missing = []
)
SELECT report AS file_id, row_pos, stratum, label, cells, n_surveys
FROM (${report_pages})
