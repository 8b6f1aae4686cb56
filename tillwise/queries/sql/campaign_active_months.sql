-- uses: build_campaign_fact
SELECT DISTINCT voucher_code, month_start
FROM build_campaign_fact
WHERE voucher_code IS NOT NULL AND month_start IS NOT NULL
