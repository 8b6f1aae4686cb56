SELECT
    row_no,
    nullif(lower(trim(shop_name, $space)), '') AS shop_name,
    nullif(trim(trade_type, $space), '') AS trade_type,
    coalesce(lower(trim(lease_status, $space)) IN ('expired', 'terminated', 'exited'), false) AS exited
FROM tenant_leases
