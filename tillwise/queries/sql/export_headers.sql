-- uses: export_header_rows
SELECT file_path, name, dataset, sheet_column, trim(cell, $space) AS header
FROM export_header_rows
JOIN export_cells USING (file_path)
WHERE sheet_row = header_row AND header <> ''
