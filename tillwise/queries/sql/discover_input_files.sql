SELECT
    file_path,
    string_split(file_path, '/')[-1] AS file_name,
    CASE
        WHEN starts_with(file_name, '~$') OR NOT ends_with(file_name, '.xlsx') THEN 'skipped'
        WHEN contains(lower(file_name), 'combined_mall_campaign') THEN 'mall'
        WHEN contains(lower(file_name), 'combined_brand_campaign') THEN 'brand'
        WHEN contains(lower(file_name), 'combined_mall_trans') THEN 'transactions'
        WHEN contains(lower(file_name), 'gto') AND contains(file_name, '08') THEN 'gto'
        ELSE 'skipped'
    END AS role,
    octet_length(content) AS size_bytes
FROM workbook_files
