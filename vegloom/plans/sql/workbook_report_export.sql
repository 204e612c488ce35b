SELECT 'page=' || page || '/surveys.xlsx' AS file, n_rows
FROM (${resumable_report_export})
