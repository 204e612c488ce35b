WITH RECURSIVE found AS (SELECT *, count(DISTINCT survey) OVER () AS total FROM (${presences})),
sets AS (
    SELECT survey, total, [taxon] AS members FROM found
    UNION ALL
    SELECT survey, sets.total, members || [taxon]
    FROM sets JOIN found USING (survey)
    WHERE taxon > members[-1] AND len(members) < 4
    QUALIFY count(*) OVER (PARTITION BY members, taxon) * 100 >= greatest(500, sets.total)
)
SELECT array_to_string(members, '|') AS taxa, len(members)::INTEGER AS set_size,
    count(*) AS n_surveys, count(*) / total AS support
FROM sets
WHERE len(members) > 1
GROUP BY members, total
