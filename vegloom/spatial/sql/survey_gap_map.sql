WITH located AS (FROM (${survey_facts}) JOIN (${survey_points}) USING (survey) WHERE taxa <> []),
squares AS (
    SELECT DISTINCT (square_x * 10 + east)::INTEGER AS square_x,
        (square_y * 10 + north)::INTEGER AS square_y
    FROM located, range(10) AS eastward(east), range(10) AS northward(north)
),
counts AS (
    SELECT floor(x / 1000)::INTEGER AS square_x, floor(y / 1000)::INTEGER AS square_y, count(*) AS n
    FROM located GROUP BY 1, 2
),
nearest AS (
    SELECT squares.*, min({
        'squared': (x - squares.square_x * 1000.0 - 500) ^ 2 + (y - squares.square_y * 1000.0 - 500) ^ 2,
        'survey': survey
    }) AS best
    FROM squares, located
    WHERE year(date) >= 2020
    GROUP BY ALL
)
SELECT square_x, square_y, coalesce(n, 0) AS n_surveys, best.survey AS nearest_survey,
    sqrt(best.squared) AS distance_m
FROM squares LEFT JOIN counts USING (square_x, square_y) LEFT JOIN nearest USING (square_x, square_y)
