SELECT lower(trim(written, $space)) AS outlet_name, count(*) AS n_rows
FROM (
    SELECT outlet_name AS written FROM mall_redemptions
    UNION ALL SELECT outlet_name FROM brand_redemptions
    UNION ALL SELECT outlet_name FROM member_transactions
)
WHERE outlet_name <> ''
GROUP BY ALL
