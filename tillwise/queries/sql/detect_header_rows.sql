-- uses: export_headers export_values
SELECT
    file_path, header_row,
    (SELECT count(*) FROM export_headers h WHERE h.file_path = f.file_path)::INTEGER AS n_columns,
    (SELECT count(DISTINCT sheet_row) FROM export_values v WHERE v.file_path = f.file_path) AS n_data_rows
FROM export_header_rows f
