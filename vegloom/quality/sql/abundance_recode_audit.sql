SELECT min(src_seq) AS first_seq, protocol, abundance, value,
    coalesce(value IN ('0', '0.1', '0.2', '0.5', '1', '2', '3', '4', '5'), false) AS on_scale,
    count(*) AS n_rows, count(DISTINCT survey) AS n_surveys
FROM (${plant_records})
GROUP BY protocol, abundance, value
