-- The header entries of the rows in `selected`.
SELECT report, survey, attribute_pos, attribute, string_agg(value, ';' ORDER BY first_seq) AS value
FROM (
    SELECT report, survey, attribute_pos, attribute, value, min(src_seq) AS first_seq
    FROM (${attribute_texts})
    GROUP BY ALL
)
GROUP BY ALL
