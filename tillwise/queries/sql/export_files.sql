SELECT
    file_path,
    lower(string_split(file_path, '/')[-1]) AS name,
    name LIKE '%outlet%' AND name LIKE '%code%' AS is_outlet_list,
    CASE
        WHEN starts_with(name, 'combined_') OR is_outlet_list THEN 'skip'
        WHEN name LIKE '%mall%' AND name LIKE '%campaign%' THEN 'mall_campaign'
        WHEN name LIKE '%mall%' AND name LIKE '%member%' THEN 'mall_member'
        WHEN name LIKE '%brand%' AND name LIKE '%reward%' THEN 'brand_rewards'
        WHEN name LIKE '%gto%' AND name LIKE '%sales%' THEN 'gto_monthly_sales'
        WHEN name LIKE '%gto%' AND name LIKE '%rent%' THEN 'gto_monthly_rent'
        WHEN name LIKE '%gto%' AND regexp_matches(name, 'turnover|occupancy') THEN 'gto_tenant_turnover'
        ELSE 'unknown'
    END AS dataset,
    n_rows
FROM (SELECT file_path, count(*) AS n_rows FROM export_rows GROUP BY ALL)
