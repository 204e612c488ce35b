SELECT survey, stratum, taxon, src_seq IS NOT NULL AS observed, coalesce(value, '') AS value
FROM (SELECT survey, stratum, taxon FROM (${survey_axis}), (${taxon_axis}))
LEFT JOIN (${survey_cells}) USING (survey, stratum, taxon)
