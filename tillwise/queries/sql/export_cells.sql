SELECT file_path, sheet_row, generate_subscripts(cells, 1)::INTEGER - 1 AS sheet_column, unnest(cells) AS cell
FROM export_rows
