-- The report of the rows in `selected`, with all attributes and pages of 250 surveys.
WITH reports AS (
    SELECT 0 AS report, list(attribute ORDER BY attribute_pos) AS attributes, 250 AS width
    FROM (${attribute_order})
)
SELECT page, row_pos, stratum, label, cells
FROM (${report_pages})
