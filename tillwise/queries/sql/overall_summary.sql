-- uses: build_campaign_fact
SELECT
    avg(amount) AS overall_mean_revenue,
    stddev_samp(amount) AS overall_std_revenue,
    count(*) AS n_receipts,
    count(DISTINCT voucher_code) AS n_campaigns,
    count(DISTINCT voucher_code) FILTER (campaign_source = 'mall') AS n_mall_campaigns,
    count(DISTINCT voucher_code) FILTER (campaign_source = 'brand') AS n_brand_campaigns
FROM build_campaign_fact
