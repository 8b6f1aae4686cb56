-- uses: build_campaign_fact
SELECT
    *,
    round_even(round(100 * (redemptions / nullif(lag(redemptions) OVER months, 0) - 1), 9), 2)
        AS redemptions_mom_pct,
    round_even(round(100 * (points_issued / nullif(lag(points_issued) OVER months, 0) - 1), 9), 2)
        AS points_issued_mom_pct,
    round_even(round(100 * (txn_amount / nullif(lag(txn_amount) OVER months, 0) - 1), 9), 2)
        AS txn_amount_mom_pct
FROM (
    SELECT
        month_start, count(DISTINCT receipt_no) AS redemptions,
        coalesce(sum(points_earned), 0) AS points_issued, sum(amount) AS txn_amount
    FROM build_campaign_fact
    WHERE month_start IS NOT NULL
    GROUP BY ALL
)
WINDOW months AS (ORDER BY month_start)
