-- uses: build_campaign_fact
SELECT
    month_start, month_year,
    sum(if(campaign_source = 'mall', amount, 0)) AS mall_amount,
    sum(if(campaign_source = 'brand', amount, 0)) AS brand_amount
FROM build_campaign_fact
WHERE month_start IS NOT NULL
GROUP BY ALL
