-- uses: outlet_facts rent_statements
SELECT DISTINCT
    shop_name AS outlet_name, month_start, coalesce(gto_amount, 0) AS gto_amount, coalesce(gto_rent, 0) AS gto_rent
FROM outlet_facts
LEFT JOIN (
    SELECT * FROM rent_statements QUALIFY row_number() OVER (PARTITION BY shop_name, month_start ORDER BY row_no) = 1
) USING (shop_name, month_start)
WHERE shop_name IS NOT NULL AND month_start IS NOT NULL
