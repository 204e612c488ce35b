WITH named AS (
    SELECT *, trim(regexp_replace(lower(piece), ' +', ' ', 'g'), ' ') AS observer
    FROM (SELECT *, unnest(regexp_split_to_array(observateurs, '[,;]')) AS piece FROM observations)
    WHERE observer <> ''
),
teams AS (SELECT DISTINCT observateurs, observer FROM named),
partners AS (
    SELECT a.observer, count(DISTINCT b.observer) - 1 AS n_partners
    FROM teams a JOIN teams b USING (observateurs)
    GROUP BY ALL
)
SELECT observer, count(DISTINCT numero_releve) AS n_surveys, count(DISTINCT lb_nom) AS n_taxa,
    count(DISTINCT date_min) AS n_days, min(date_min) AS first_date, max(date_min) AS last_date,
    n_partners
FROM named JOIN partners USING (observer)
GROUP BY ALL
