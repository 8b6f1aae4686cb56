-- uses: export_headers
SELECT file_path, column_name, min(sheet_column) AS sheet_column
FROM export_headers
JOIN (VALUES
    ('SrNo.', 'sr_no'), ('Campaign Code', 'voucher_code'), ('Outlet Code', 'outlet_code'),
    ('Outlet Name', 'outlet_name'), ('Transact Date', 'redeem_date'), ('Receipt No', 'receipt_no')
) wide (header, column_name) USING (header)
WHERE ends_with(file_path, '.xlsx') AND dataset <> 'skip'
    AND regexp_matches(name, 'campaign|brand|reward') AND NOT regexp_matches(name, 'gto|member')
GROUP BY file_path, column_name
QUALIFY count_if(column_name IN ('voucher_code', 'outlet_name', 'redeem_date')) OVER (PARTITION BY file_path) = 3
