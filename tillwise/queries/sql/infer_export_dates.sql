-- uses: export_headers export_values_as_dates
SELECT file_path, sheet_row, sheet_column, day_first, parsed_date
FROM export_values_as_dates
JOIN export_headers USING (file_path, sheet_column)
WHERE dataset <> 'skip' AND header ILIKE '%date%'
