WITH selected AS (SELECT 0 AS report, * FROM observations),
counted AS (
    SELECT survey, attribute, value, min(src_seq) AS first_seq, count(*) AS n_rows
    FROM (${attribute_texts})
    GROUP BY ALL
)
SELECT survey, attribute, count(*) AS n_values, first(value ORDER BY first_seq) AS first_value,
    first(value ORDER BY n_rows DESC, first_seq) AS commonest_value,
    (sum(n_rows) - max(n_rows))::BIGINT AS n_dissenting
FROM counted
GROUP BY ALL
HAVING count(*) > 1
