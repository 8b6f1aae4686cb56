-- uses: prepare_gto_sales outlet_facts
SELECT
    shop_name, month_start, gto_amount,
    coalesce(spend, 0) AS member_sales,
    greatest(gto_amount - member_sales, 0) AS non_member_sales
FROM (SELECT shop_name, month_start, sum(gto_amount) AS gto_amount FROM prepare_gto_sales GROUP BY ALL)
LEFT JOIN (SELECT shop_name, month_start, sum(amount) AS spend FROM outlet_facts GROUP BY ALL)
    USING (shop_name, month_start)
