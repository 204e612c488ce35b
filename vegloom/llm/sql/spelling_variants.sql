-- The spelling groups of all words of the documents.
WITH occurrences AS (${letter_runs})
FROM (${spelling_groups})
