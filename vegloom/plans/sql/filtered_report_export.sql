WITH selected AS (
    SELECT 0 AS report, *
    FROM observations
    WHERE regexp_matches(numero_releve, 'VOR-|KEL.20', 's')
        AND regexp_matches(observateurs, 'Quervalin|Droz.mard', 's')
        AND date_min IN (DATE '2019-06-15', DATE '2022-05-21', DATE '2024-06-08')
),
reports AS (
    SELECT 0 AS report, list(attribute ORDER BY attribute_pos) AS attributes, 16382 AS width
    FROM (${attribute_order})
)
SELECT page, row_pos, stratum, label, cells
FROM (${report_pages})
