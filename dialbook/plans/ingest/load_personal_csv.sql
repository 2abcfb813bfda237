WITH records AS (
    SELECT list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda field: nullif(if(
            field LIKE '"%',
            replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'),
            field
        ), '')
    ) AS f
    FROM personal_csv
    WHERE line_no <> 1 AND trim(line, ' ') <> ''
)
SELECT
    try_cast(regexp_extract(f[1], '^ *(-?[0-9]+) *$', 1) AS BIGINT) AS id,
    f[2] AS name,
    f[3] AS address,
    try_cast(regexp_extract(f[4], '^ *(-?[0-9]+(\.[0-9]*)?) *$', 1) AS DOUBLE) AS sales_amount
FROM records
