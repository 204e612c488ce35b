WITH found AS (${labelled_presences}),
candidates AS (SELECT DISTINCT habitat AS candidate, n_surveys AS size FROM found),
counts AS (SELECT habitat AS candidate, taxon, count(*) AS n_with FROM found GROUP BY ALL),
fits AS (
    SELECT survey, habitat, candidate,
        avg((coalesce(n_with, 0) - itself) / (size - itself)) AS fit
    FROM (SELECT *, (candidate = habitat)::INTEGER AS itself FROM found, candidates)
    LEFT JOIN counts USING (candidate, taxon)
    WHERE size > itself
    GROUP BY ALL
)
SELECT survey, habitat, max(fit) FILTER (candidate = habitat) AS own_fit,
    first(candidate ORDER BY round(fit, 12) DESC, candidate) AS best_habitat, max(fit) AS best_fit
FROM fits
GROUP BY survey, habitat
HAVING round(best_fit, 12) > round(own_fit, 12)
