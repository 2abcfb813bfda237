WITH lines AS (
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda field: nullif(if(
            field LIKE '"%',
            replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'),
            field
        ), '')
    ) AS f
    FROM sales_csv
    WHERE trim(line, ' ') <> ''
), headers AS (
    SELECT file_name, list_transform(f, lambda name: lower(ltrim(name, chr(65279)))) AS names
    FROM lines
    WHERE line_no = 1
), records AS (
    SELECT
        f[list_position(names, 'id')] AS id,
        f[list_position(names, 'caller_id')] AS caller_id,
        f[list_position(names, 'company')] AS company,
        f[list_position(names, 'recipient')] AS recipient,
        f[list_position(names, 'age')] AS age,
        f[list_position(names, 'country')] AS country,
        f[list_position(names, 'product_sold')] AS product_sold,
        f[list_position(names, 'quantity')] AS quantity
    FROM lines LEFT JOIN headers USING (file_name)
    WHERE line_no <> 1
)
SELECT * REPLACE (
    try_cast(regexp_extract(id, '^ *(-?[0-9]+) *$', 1) AS BIGINT) AS id,
    try_cast(regexp_extract(caller_id, '^ *(-?[0-9]+) *$', 1) AS BIGINT) AS caller_id,
    try_cast(regexp_extract(age, '^ *(-?[0-9]+) *$', 1) AS BIGINT) AS age,
    try_cast(regexp_extract(quantity, '^ *(-?[0-9]+) *$', 1) AS BIGINT) AS quantity
)
FROM records
