-- uses: campaign_roi
SELECT
    ranking,
    row_number() OVER (PARTITION BY ranking ORDER BY round(value, 4) DESC, voucher_code, campaign_source)::INTEGER
        AS position,
    voucher_code, campaign_source, value
FROM (
    SELECT 'roi' AS ranking, voucher_code, campaign_source, roi AS value FROM campaign_roi WHERE roi IS NOT NULL
    UNION ALL
    SELECT 'revenue', trim(voucher_code, $space) AS code, campaign_source, sum(amount)
    FROM build_campaign_fact WHERE code <> '' GROUP BY ALL
)
QUALIFY position <= 10
