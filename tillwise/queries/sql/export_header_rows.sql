-- uses: export_files export_cells
SELECT
    file_path, name, dataset,
    CASE
        WHEN dataset IN ('gto_monthly_sales', 'gto_tenant_turnover') THEN 7
        WHEN dataset = 'gto_monthly_rent' THEN 8
        WHEN is_outlet_list THEN min(sheet_row) FILTER (trim(cell, $space) IN ('Shop Name', 'Brand'))
        ELSE coalesce(min(sheet_row) FILTER (cell = 'SrNo.'), 0)
    END AS header_row
FROM export_files
LEFT JOIN export_cells USING (file_path)
GROUP BY file_path, name, dataset, is_outlet_list
