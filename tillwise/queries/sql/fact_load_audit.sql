-- uses: typed_redemptions build_campaign_fact
WITH joined AS (
    SELECT campaign_source, excluded, coalesce(isfinite(amount) AND amount <> 0, false) AS paid
    FROM typed_redemptions
    LEFT JOIN member_transactions t ON nullif(receipt, '') = trim(t.receipt_no, $space)
    WHERE NOT blank
)
SELECT
    source AS campaign_source,
    (SELECT count(*) FROM typed_redemptions WHERE campaign_source = source) AS rows_read,
    (SELECT count(*) FROM typed_redemptions WHERE campaign_source = source AND blank) AS blank_rows,
    (SELECT count(*) FROM joined WHERE campaign_source = source) AS joined_rows,
    (SELECT count(*) FROM joined WHERE campaign_source = source AND excluded) AS excluded_rows,
    (SELECT count(*) FROM joined WHERE campaign_source = source AND NOT excluded AND NOT paid) AS no_amount_rows,
    count(f.amount) AS fact_rows,
    count(DISTINCT f.outlet_name) AS n_outlets,
    count(DISTINCT f.voucher_code) AS n_voucher_codes
FROM (VALUES ('mall'), ('brand')) sources (source)
LEFT JOIN build_campaign_fact f ON f.campaign_source = source
GROUP BY source
