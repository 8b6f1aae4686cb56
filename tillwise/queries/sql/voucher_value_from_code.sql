-- uses: stacked_redemptions
SELECT
    voucher_code,
    CASE
        WHEN contains(code, '2024-') THEN split_part(substr(code, strpos(code, '2024-') + 5), '_', 1)
        WHEN contains(code, 'EYR-35000') THEN '2500'
        WHEN contains(code, 'EYR-75000') THEN '5625'
        WHEN contains(code, 'EYR-100000') THEN '7500'
        WHEN contains(code, 'EYR-150000') THEN '11250'
        ELSE ''
    END AS code_value,
    count(*) AS n_redemptions
FROM (SELECT voucher_code, trim(voucher_code, $space) AS code FROM stacked_redemptions)
WHERE voucher_code IS NOT NULL
GROUP BY ALL
