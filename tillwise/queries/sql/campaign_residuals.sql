-- uses: build_campaign_fact
WITH coded AS (
    SELECT *, trim(voucher_code, $space) AS code FROM build_campaign_fact
), most_used AS (
    SELECT code FROM coded WHERE code <> '' GROUP BY code ORDER BY count(*) DESC, code LIMIT 67
), scored AS (
    SELECT campaign_source, sr_no, receipt_no, level, amount, avg(amount) OVER (PARTITION BY level) AS fitted
    FROM (SELECT *, CASE WHEN code IN (SELECT code FROM most_used) THEN code ELSE 'other' END AS level FROM coded)
)
SELECT
    *,
    round(amount - fitted, 10) AS residual,
    round((amount - fitted) / coalesce(nullif(stddev_samp(amount - fitted) OVER (), 0), 1), 10) AS std_resid
FROM scored
QUALIFY count(*) OVER () >= 10
