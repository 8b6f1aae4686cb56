-- uses: build_campaign_fact
SELECT
    *,
    CASE WHEN voucher_value > 0 THEN avg_revenue / voucher_value END AS roi,
    CASE WHEN round(roi, 4) > 1 THEN 'positive' WHEN round(roi, 4) = 1 THEN 'break-even'
        WHEN round(roi, 4) <> 0 THEN 'negative' END AS roi_label
FROM (
    SELECT
        voucher_code, max(campaign_source) AS campaign_source, count(*) AS n_redemptions,
        sum(amount) AS total_revenue, avg(amount) AS avg_revenue, median(voucher_value) AS voucher_value
    FROM build_campaign_fact
    WHERE voucher_code IS NOT NULL
    GROUP BY voucher_code
)
