SELECT numero_releve AS survey, row_number() OVER (ORDER BY min(src_seq)) AS survey_pos,
    min(src_seq) AS first_seq, count(*) AS n_rows
FROM observations
WHERE numero_releve IS NOT NULL
GROUP BY numero_releve
