SELECT row_no, shop_name, date_trunc('month', reported)::DATE AS month_start, amount AS gto_amount
FROM (
    SELECT
        row_no,
        lower(trim(shop_name, $space)) AS shop_name,
        trim(gto_reporting_month, $space) AS month_text,
        trim(gto_amount, $space) AS amount_text,
        CASE WHEN contains(month_text, '0000') THEN NULL
        WHEN regexp_full_match(month_text, '[A-Za-z]{3}-\d{4}') THEN try_strptime(month_text, '%b-%Y')
        WHEN regexp_full_match(month_text, '(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})( \d\d:[0-5]\d(:[0-5]\d)?)?')
        THEN try_strptime(month_text, [
            '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S',
            '%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S'
        ])
        END AS reported,
        CASE WHEN regexp_full_match(amount_text, '[+-]?\d+(\.\d+)?') THEN amount_text::DOUBLE END AS amount
    FROM gto_sales
)
WHERE shop_name <> '' AND reported IS NOT NULL AND amount IS NOT NULL
