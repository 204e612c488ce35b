SELECT survey, count(*) AS n_taxa, count(taxon_id) AS n_listed,
    weighted_avg(light, weight) AS light, weighted_avg(moisture, weight) AS moisture,
    weighted_avg(reaction, weight) AS reaction
FROM (${taxon_weights}) LEFT JOIN (${name_entries}) USING (taxon)
GROUP BY survey
