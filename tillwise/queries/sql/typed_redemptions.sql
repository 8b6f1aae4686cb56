-- uses: stacked_redemptions
SELECT
    campaign_source, sr_no, voucher_code, outlet_code, outlet_name,
    trim(receipt_no, $space) AS receipt,
    CASE WHEN regexp_full_match(value_text, '[+-]?\d+(\.\d+)?') THEN value_text::DOUBLE END AS face_value,
    CASE WHEN regexp_full_match(date_text, '(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})( \d\d:[0-5]\d(:[0-5]\d)?)?')
        AND NOT contains(date_text, '0000')
        THEN try_strptime(date_text, [
            '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S',
            '%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S'
        ])
    END AS redeemed_at,
    coalesce(
        (contains(lower(voucher_code), 'min40') AND face_value = 7)
        OR (contains(lower(voucher_code), 'min300') AND face_value = 25), false) AS excluded,
    coalesce(sr_no::VARCHAR, voucher_code, voucher_value, outlet_code, outlet_name, redeem_date, receipt_no)
        IS NULL AS blank
FROM (
    SELECT *, trim(voucher_value, $space) AS value_text, trim(redeem_date, $space) AS date_text
    FROM stacked_redemptions
)
