-- uses: typed_redemptions
SELECT
    campaign_source, r.sr_no, voucher_code, face_value AS voucher_value, r.outlet_code, r.outlet_name, redeemed_at,
    date_trunc('month', redeemed_at)::DATE AS month_start,
    strftime(redeemed_at, '%b-%Y') AS month_year,
    receipt AS receipt_no, amount, transaction_type,
    CASE WHEN isfinite(points_earned) THEN points_earned END AS points_earned,
    trans_date
FROM typed_redemptions r
JOIN member_transactions t ON receipt = trim(t.receipt_no, $space)
WHERE receipt <> '' AND isfinite(amount) AND amount <> 0 AND NOT excluded
