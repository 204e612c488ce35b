WITH RECURSIVE squares AS MATERIALIZED (
    SELECT [floor(x / 1000), floor(y / 1000)]::INTEGER[] AS square,
        list(DISTINCT accepted_id) AS plants
    FROM (${accepted_name_lists}) JOIN (${survey_points}) USING (survey)
    WHERE accepted_id IN (SELECT taxon_id FROM taxon_reference WHERE watch_status = 'protected')
    GROUP BY ALL
),
-- `held` has a plant once for each chosen square with it.
choices AS (
    SELECT 0 AS priority, []::INTEGER[][] AS taken, []::BIGINT[] AS held, []::BIGINT[] AS secured,
        0::BIGINT AS n_protected, 0::BIGINT AS gain
    UNION ALL
    SELECT priority + 1, list_append(taken, square), now_held,
        [plant FOR plant IN list_distinct(now_held) IF len([1 FOR p IN now_held IF p = plant]) >= 3],
        len(plants), next_gain
    FROM (
        SELECT *, held || plants AS now_held,
            len([plant FOR plant IN plants IF NOT list_contains(secured, plant)]) AS next_gain
        FROM choices, squares
        WHERE next_gain > 0 AND NOT list_contains(taken, square)
        ORDER BY next_gain DESC, square
        LIMIT 1
    )
)
SELECT priority, taken[-1][1] AS square_x, taken[-1][2] AS square_y, n_protected, gain,
    len(secured) AS n_secured
FROM choices
WHERE priority > 0
