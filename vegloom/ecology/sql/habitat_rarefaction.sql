WITH efforts AS (
    SELECT habitat, n_surveys AS n, n_with AS k,
        unnest([1::BIGINT << bit FOR bit IN range(40) IF 1::BIGINT << bit < n_surveys]
            || [n_surveys]) AS m
    FROM (${synoptic_table})
)
SELECT habitat, m AS effort, n AS n_surveys, count(*) AS n_taxa,
    sum(CASE
        WHEN k + m > n THEN 1
        ELSE 1 - exp(lgamma(n - k + 1) + lgamma(n - m + 1) - lgamma(n - k - m + 1) - lgamma(n + 1))
    END) AS expected_taxa,
    count(*) + (n - 1) / n * count_if(k = 1) * (count_if(k = 1) - 1) / (2 * (count_if(k = 2) + 1))
        AS estimated_taxa
FROM efforts
GROUP BY habitat, m, n
