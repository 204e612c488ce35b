WITH gaps AS (
    SELECT numero_releve AS survey, observateurs AS observers, date_min, src_seq, lb_nom,
        date_min - lag(date_min) OVER (
            PARTITION BY numero_releve, observateurs ORDER BY date_min, src_seq
        ) AS gap
    FROM observations
    WHERE numero_releve IS NOT NULL AND date_min IS NOT NULL
),
runs AS (
    SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY survey, observers ORDER BY date_min)
        AS run
    FROM gaps
)
SELECT survey,
    row_number() OVER (PARTITION BY survey ORDER BY min(date_min), min(src_seq)) AS visit_no,
    observers, min(date_min) AS first_date, max(date_min) AS last_date, count(*) AS n_rows,
    count(DISTINCT lb_nom) AS n_taxa
FROM runs
GROUP BY survey, observers, run
QUALIFY count(*) OVER (PARTITION BY survey) > 1
