-- Which survey has which taxon.
SELECT numero_releve AS survey, lb_nom AS taxon, min(src_seq) AS first_seq
FROM observations
WHERE numero_releve IS NOT NULL AND lb_nom IS NOT NULL
GROUP BY ALL
