-- uses: build_campaign_fact
SELECT dimension, value, row_number() OVER (PARTITION BY dimension ORDER BY month, value) AS position
FROM (
    SELECT 'month' AS dimension, month_year AS value, month_start AS month FROM build_campaign_fact
    UNION SELECT 'source', campaign_source, NULL FROM build_campaign_fact
    UNION SELECT 'outlet', outlet_name, NULL FROM build_campaign_fact
    UNION SELECT 'campaign', voucher_code, NULL FROM build_campaign_fact
    WHERE campaign_source = 'mall' AND outlet_name = 'Quorvale Market' AND year(month_start) = 2024
)
WHERE value IS NOT NULL
