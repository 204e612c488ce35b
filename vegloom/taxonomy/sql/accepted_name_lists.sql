WITH RECURSIVE walks AS (
    SELECT taxon, [taxon_id] AS path, taxon AS name, synonym_of FROM (${name_entries})
    UNION ALL
    SELECT taxon, path || [next.taxon_id], next.taxon_name, next.synonym_of
    FROM walks JOIN taxon_reference next ON next.taxon_id = walks.synonym_of
    WHERE NOT list_contains(path, next.taxon_id)
)
SELECT min(first_seq) AS first_seq, survey, coalesce(name, found.taxon) AS taxon,
    path[-1] AS accepted_id, count(*) AS n_names, max(len(path) - 1)::INTEGER AS max_hops
FROM (${presences}) found
LEFT JOIN walks ON walks.taxon = found.taxon AND synonym_of IS NULL
GROUP BY ALL
