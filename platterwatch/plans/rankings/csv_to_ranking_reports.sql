SELECT * EXCLUDE (input)
FROM ranking_report_rows
WHERE input = 'csv'
