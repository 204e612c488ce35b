-- The plant records of all observations.
WITH selected AS (FROM observations)
${valued_records}
