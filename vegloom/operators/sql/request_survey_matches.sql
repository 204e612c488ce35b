SELECT request_id, numero_releve AS survey,
    row_number() OVER (PARTITION BY request_id ORDER BY min(src_seq)) AS survey_pos,
    count(*) AS n_kept, max(n_total) AS n_total
FROM (SELECT *, count(*) OVER (PARTITION BY numero_releve) AS n_total FROM observations)
JOIN (${request_tokens}) ON (${request_keeps_row})
WHERE numero_releve IS NOT NULL
GROUP BY request_id, numero_releve
