-- uses: finite_transactions
SELECT
    sr_no, receipt_no,
    CASE WHEN amount < amount_low THEN amount_low WHEN amount > amount_high THEN amount_high ELSE amount END AS amount,
    CASE WHEN points_earned < points_low THEN points_low WHEN points_earned > points_high THEN points_high
        ELSE points_earned END AS points_earned,
    (amount BETWEEN amount_low AND amount_high AND points_earned BETWEEN points_low AND points_high) IS FALSE
        AS is_outlier
FROM (
    SELECT *,
        quantile_cont(amount, 0.015) OVER () AS amount_low,
        quantile_cont(amount, 0.985) OVER () AS amount_high,
        quantile_cont(points_earned, 0.015) OVER () AS points_low,
        quantile_cont(points_earned, 0.985) OVER () AS points_high
    FROM finite_transactions
)
