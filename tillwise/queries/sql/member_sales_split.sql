-- uses: shop_month_member_split
SELECT
    month_start, strftime(month_start, '%b-%Y') AS month_year,
    sum(gto_amount) AS gto_amount, sum(member_sales) AS member_sales, sum(non_member_sales) AS non_member_sales
FROM shop_month_member_split
WHERE year(month_start) > 2000
GROUP BY ALL
