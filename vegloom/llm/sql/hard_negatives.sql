-- The hard negatives of the embeddings under their own labels.
WITH labelled AS (FROM embeddings)
FROM (${mined_negatives})
