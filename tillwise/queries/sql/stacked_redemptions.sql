SELECT 'mall' AS campaign_source, * FROM mall_redemptions
UNION ALL
SELECT 'brand', * FROM brand_redemptions
