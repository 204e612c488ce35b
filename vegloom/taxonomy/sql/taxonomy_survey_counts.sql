WITH RECURSIVE lineage AS (
    SELECT taxon_id AS member_id, taxon_id, parent_id FROM taxon_reference
    UNION
    SELECT member_id, parent.taxon_id, parent.parent_id
    FROM lineage JOIN taxon_reference parent ON parent.taxon_id = lineage.parent_id
),
found AS (
    SELECT survey, taxon, taxon_id AS member_id
    FROM (${presences}) JOIN (${name_entries}) USING (taxon)
),
depths AS (
    SELECT member_id AS taxon_id, (count(*) - 1)::INTEGER AS n_ancestors
    FROM lineage
    GROUP BY member_id
)
SELECT taxon_id, taxon_name, taxon_rank, n_ancestors, count(DISTINCT taxon) AS n_names,
    count(DISTINCT survey) AS n_surveys
FROM taxon_reference
JOIN depths USING (taxon_id)
JOIN lineage USING (taxon_id)
LEFT JOIN found USING (member_id)
GROUP BY ALL
