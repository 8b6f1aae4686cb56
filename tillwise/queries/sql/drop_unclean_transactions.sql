SELECT sr_no, receipt_no, outlet_name, transaction_type, amount, points_earned
FROM (
    SELECT *,
        2.5 * quantile_cont(amount, 0.25) OVER ()
            - 1.5 * quantile_cont(amount, 0.75) OVER () AS amount_low,
        2.5 * quantile_cont(amount, 0.75) OVER ()
            - 1.5 * quantile_cont(amount, 0.25) OVER () AS amount_high,
        2.5 * quantile_cont(points_earned, 0.25) OVER ()
            - 1.5 * quantile_cont(points_earned, 0.75) OVER () AS points_low,
        2.5 * quantile_cont(points_earned, 0.75) OVER ()
            - 1.5 * quantile_cont(points_earned, 0.25) OVER () AS points_high
    FROM member_transactions
    WHERE isfinite(amount) AND isfinite(points_earned) AND (receipt_no || outlet_name || transaction_type) IS NOT NULL
)
WHERE amount BETWEEN amount_low AND amount_high AND points_earned BETWEEN points_low AND points_high
