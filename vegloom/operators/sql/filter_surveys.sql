FROM (${source_rows})
WHERE regexp_matches(numero_releve, 'VOR-|KEL.20', 's')
