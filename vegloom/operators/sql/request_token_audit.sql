WITH tokens AS (
    SELECT request_id, 'surveys' AS filter, unnest(survey_tokens) AS token FROM (${request_tokens})
    UNION
    SELECT request_id, 'observers', unnest(observer_tokens) FROM (${request_tokens})
),
texts AS (
    SELECT 'surveys' AS filter, numero_releve AS text, count(*) AS n FROM observations GROUP BY ALL
    UNION ALL
    SELECT 'observers', observateurs, count(*) FROM observations GROUP BY ALL
),
tried AS (
    SELECT *, text LIKE '%' || token || '%' ESCAPE '\' AS matches, text IS NOT NULL AND [
        run FOR run IN regexp_extract_all('%' || token || '%', '(?s)(?:\\.|[^%_\\])+')
        IF NOT contains(text, regexp_replace(run, '(?s)\\(.)', '\1', 'g'))
    ] = [] AS is_fetched
    FROM tokens LEFT JOIN texts USING (filter)
)
SELECT request_id, filter, token,
    coalesce(sum(n) FILTER (matches), 0)::BIGINT AS n_rows,
    count(*) FILTER (matches) AS n_texts,
    coalesce(sum(n) FILTER (matches AND NOT contains(text, token)), 0)::BIGINT AS n_by_wildcard,
    coalesce(sum(n) FILTER (is_fetched), 0)::BIGINT AS n_fetched
FROM tried
GROUP BY ALL
