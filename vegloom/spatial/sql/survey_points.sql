-- Each survey's latest complete position.
SELECT numero_releve AS survey, x_m::DOUBLE AS x, y_m::DOUBLE AS y,
    floor(x / 10000)::INTEGER AS square_x, floor(y / 10000)::INTEGER AS square_y
FROM survey_locations
WHERE x_m IS NOT NULL AND y_m IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY numero_releve ORDER BY location_id DESC) = 1
