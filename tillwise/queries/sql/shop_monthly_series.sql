-- uses: rent_statements
WITH observed AS (
    SELECT shop_name, month_start, sum(gto_amount) AS value
    FROM rent_statements
    WHERE shop_name IS NOT NULL AND month_start IS NOT NULL AND gto_amount IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT shop_name, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM observed
    GROUP BY shop_name
)
SELECT *
FROM calendar
LEFT JOIN (
    SELECT
        *,
        round_even(round(100 * (value / nullif(lag(value) OVER months, 0) - 1), 9), 2) AS mom_pct_change,
        round_even(round(100 * avg(value) OVER (months ROWS 2 PRECEDING), 6), 0) / 100 AS ma3
    FROM observed
    WINDOW months AS (PARTITION BY shop_name ORDER BY month_start)
) USING (shop_name, month_start)
