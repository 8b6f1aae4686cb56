-- uses: build_campaign_fact
SELECT * REPLACE (
    nullif(voucher_code, '') AS voucher_code,
    nullif(outlet_code, '') AS outlet_code,
    nullif(outlet_name, '') AS outlet_name,
    nullif(transaction_type, '') AS transaction_type
)
FROM build_campaign_fact
