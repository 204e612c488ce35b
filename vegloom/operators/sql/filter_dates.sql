FROM (${source_rows})
WHERE date_min IN (DATE '2019-06-15', DATE '2022-05-21', DATE '2024-06-08')
