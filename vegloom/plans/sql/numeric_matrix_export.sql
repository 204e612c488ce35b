SELECT survey, taxon, dense_rank() OVER (ORDER BY survey) - 1 AS row_index,
    dense_rank() OVER (ORDER BY taxon) - 1 AS col_index, weight::DOUBLE AS weight,
    sqrt(weight / sum(weight) OVER (PARTITION BY survey)) AS hellinger
FROM (${taxon_weights})
