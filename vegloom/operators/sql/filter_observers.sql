FROM (${source_rows})
WHERE contains(observateurs, 'Quervalin') OR contains(observateurs, 'd''Ambrulec')
