SELECT survey, count(*) AS richness, 0 - sum(p * ln(p)) AS shannon,
    1 / sum(p * p) AS inverse_simpson, shannon / nullif(ln(richness), 0) AS evenness,
    first(taxon ORDER BY weight DESC, taxon) AS dominant_taxon
FROM (SELECT *, weight / sum(weight) OVER (PARTITION BY survey) AS p FROM (${taxon_weights}))
GROUP BY survey
