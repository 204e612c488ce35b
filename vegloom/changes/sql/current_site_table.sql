-- The site table of the observations after all changes.
WITH selected AS (SELECT 0 AS report, * FROM (${observation_upsert}))
FROM (${site_table})
