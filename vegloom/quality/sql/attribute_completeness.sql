WITH selected AS (SELECT 0 AS report, * FROM observations),
filled AS (
    SELECT DISTINCT survey, attribute, true AS is_filled
    FROM (${attribute_texts})
    WHERE trim(value, ' ') <> ''
)
SELECT coalesce(year(date), 0)::INTEGER AS year, attribute, count(*) AS n_surveys,
    count(is_filled) AS n_filled, count(is_filled) / count(*) AS share
FROM (FROM (${survey_facts}), (${attribute_order}))
LEFT JOIN filled USING (survey, attribute)
GROUP BY ALL
