-- uses: shop_monthly_series
WITH observed AS (SELECT * FROM shop_monthly_series WHERE value IS NOT NULL)
SELECT
    months.shop_name,
    months.month_start,
    coalesce(
        months.value,
        earlier.value + (later.value - earlier.value) * date_diff('month', earlier.month_start, months.month_start)
            / date_diff('month', earlier.month_start, later.month_start)
    ) AS value,
    months.value IS NULL AS is_filled
FROM shop_monthly_series AS months
ASOF JOIN observed AS earlier ON months.shop_name = earlier.shop_name AND months.month_start >= earlier.month_start
ASOF JOIN observed AS later ON months.shop_name = later.shop_name AND months.month_start <= later.month_start
