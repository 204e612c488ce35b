-- The form and root of each word of `occurrences`. Two words are one edit apart if one is the other
-- without a letter, or if they are equal without their letters at the same place.
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM occurrences
    WHERE length(word) >= 5 GROUP BY word HAVING count(*) >= 3
),
shortened AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
),
pairs AS (
    SELECT word, rest AS other FROM shortened WHERE rest IN (SELECT word FROM words)
    UNION
    SELECT a.word, b.word FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word < b.word
),
nearest AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best, max(n) AS best_n
    FROM (FROM pairs UNION ALL SELECT other, word FROM pairs) near
    JOIN words ON words.word = near.other
    GROUP BY near.word
),
formed AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
        if(best_n >= 2 * n, best, NULL) AS form, if(best_n >= 2 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN nearest USING (word)
),
rooted AS (
    SELECT word, word AS root FROM formed WHERE form IS NULL
    UNION ALL
    SELECT formed.word, root FROM formed JOIN rooted ON formed.form = rooted.word
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN rooted USING (word)
