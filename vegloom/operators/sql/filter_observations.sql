FROM (${source_rows})
WHERE regexp_matches(numero_releve, 'R1|VOR_20|KEL.202|TAZ.*R7|NIV-', 's')
    AND regexp_matches(observateurs, 'Quervalin|ard|ière')
