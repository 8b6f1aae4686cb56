-- uses: export_headers export_values
WITH renames AS (
    SELECT dataset, original_column AS header, arg_max(canonical_column, row_no) AS canonical
    FROM schema_maps
    WHERE original_column IS NOT NULL AND canonical_column IS NOT NULL
    GROUP BY ALL
), present AS (
    SELECT
        file_path, dataset, sheet_column, header, coalesce(canonical, header) AS column_name,
        count(cell) AS n_filled, if(count(cell) = 0, 'dropped', 'kept') AS status
    FROM export_headers
    LEFT JOIN renames USING (dataset, header)
    LEFT JOIN export_values USING (file_path, sheet_column)
    WHERE dataset <> 'skip'
    GROUP BY ALL
)
SELECT * FROM present
UNION ALL
SELECT file_path, dataset, NULL, NULL, canonical, 0, 'added'
FROM (
    SELECT file_path, dataset, canonical FROM export_files JOIN renames USING (dataset) WHERE dataset <> 'skip'
    EXCEPT
    SELECT file_path, dataset, column_name FROM present WHERE status = 'kept'
)
