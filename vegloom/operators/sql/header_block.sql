FROM (${survey_report_export})
WHERE row_pos <= 24
