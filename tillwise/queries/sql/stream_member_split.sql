-- uses: shop_month_member_split
SELECT * FROM shop_month_member_split
