-- The code of the label in `abundance`.
CASE abundance
    WHEN '+ : Individus peu abondants, recouvrement inférieur à 5% de la surface' THEN '0.5'
    WHEN 'i : Individu unique' THEN '0.1'
    WHEN 'r : Individus très rares, recouvrant moins de 1% de la surface' THEN '0.2'
    ELSE coalesce(substr(abundance, 1, 1), '0')
END
