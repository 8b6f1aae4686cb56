SELECT * REPLACE (
    CASE WHEN isfinite(amount) THEN amount END AS amount,
    CASE WHEN isfinite(points_earned) THEN points_earned END AS points_earned
), coalesce(
    sr_no::VARCHAR, receipt_no, trans_date::VARCHAR, outlet_code, outlet_name, transaction_type,
    amount::VARCHAR, points_earned::VARCHAR, transact_ref5, transact_ref6
) IS NULL AS blank
FROM member_transactions
