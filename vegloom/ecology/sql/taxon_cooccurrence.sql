WITH found AS (SELECT *, count(*) OVER (PARTITION BY taxon) AS n FROM (${presences}))
SELECT a.taxon AS taxon_a, b.taxon AS taxon_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) / (a.n + b.n - count(*)) AS jaccard,
    (SELECT count(DISTINCT survey) FROM found) * count(*) / (a.n * b.n) AS lift
FROM found a JOIN found b ON a.survey = b.survey AND a.taxon < b.taxon
GROUP BY a.taxon, b.taxon, a.n, b.n
HAVING count(*) >= 5
