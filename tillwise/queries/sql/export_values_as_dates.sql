-- uses: export_values
SELECT
    file_path, sheet_row, sheet_column, day_first,
    CASE WHEN regexp_full_match(text, '(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
        AND NOT contains(text, '0000')
        THEN if(day_first, try_strptime(day, ['%Y-%m-%d', '%d/%m/%Y']), try_strptime(day, ['%Y-%m-%d', '%m/%d/%Y']))
    END::DATE AS parsed_date
FROM (
    SELECT
        *, split_part(text, ' ', 1) AS day,
        bool_or(turn <= 10 AND regexp_full_match(text, '\+?\d+/[^/]*/[^/]*')
            AND try_cast(split_part(text, '/', 1) AS DOUBLE) > 12)
            OVER (PARTITION BY file_path, sheet_column) AS day_first
    FROM (
        SELECT
            *, trim(cell, $space) AS text,
            row_number() OVER (PARTITION BY file_path, sheet_column ORDER BY sheet_row) AS turn
        FROM export_values
    )
)
