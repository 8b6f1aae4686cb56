-- uses: export_files
SELECT file_path, dataset, nullif(regexp_extract(name, '20\d\d'), '')::INTEGER AS file_year, n_rows FROM export_files
