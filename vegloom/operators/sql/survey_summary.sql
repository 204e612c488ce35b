WITH selected AS (SELECT 0 AS report, * FROM observations)
FROM (${site_table})
