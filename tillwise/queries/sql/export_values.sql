-- uses: export_header_rows
SELECT file_path, sheet_row, sheet_column, cell
FROM export_header_rows
JOIN export_cells USING (file_path)
WHERE sheet_row > header_row AND cell IS NOT NULL
