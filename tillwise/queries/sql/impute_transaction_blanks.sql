-- uses: finite_transactions
SELECT
    sr_no,
    coalesce(trim(receipt_no, $space), '') AS receipt_no,
    coalesce(trim(outlet_name, $space), '') AS outlet_name,
    coalesce(trim(transaction_type, $space), '') AS transaction_type,
    coalesce(amount, 0) AS amount_zero,
    coalesce(amount, avg(amount) OVER ()) AS amount_mean,
    coalesce(amount, median(amount) OVER ()) AS amount_median,
    coalesce(points_earned, 0) AS points_zero,
    coalesce(points_earned, avg(points_earned) OVER ()) AS points_mean,
    coalesce(points_earned, median(points_earned) OVER ()) AS points_median
FROM finite_transactions
WHERE NOT blank
