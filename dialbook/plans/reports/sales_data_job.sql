WITH call_fields AS (
    SELECT list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda field: nullif(if(
            field LIKE '"%',
            replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'),
            field
        ), '')
    ) AS f
    FROM calls_csv
    WHERE line_no <> 1 AND trim(line, ' ') <> ''
), personal_fields AS (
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
), calls AS (
    SELECT
        try_cast(regexp_extract(f[1], '^ *(-?[0-9]+) *$', 1) AS BIGINT) AS id,
        f[2] AS area,
        try_cast(regexp_extract(f[3], '^ *(-?[0-9]+) *$', 1) AS BIGINT) AS made,
        try_cast(regexp_extract(f[4], '^ *(-?[0-9]+) *$', 1) AS BIGINT) AS successful,
        sign(successful) * sign(made)
            * ((200 * abs(successful::HUGEINT) + abs(made))
                // nullif(2 * abs(made::HUGEINT), 0)) / 100 AS ratio
    FROM call_fields
), personal AS (
    SELECT
        try_cast(regexp_extract(f[1], '^ *(-?[0-9]+) *$', 1) AS BIGINT) AS id,
        f[3] AS address,
        try_cast(regexp_extract(f[4], '^ *(-?[0-9]+(\.[0-9]*)?) *$', 1) AS DOUBLE) AS sales_amount
    FROM personal_fields
), pairs AS (
    SELECT * FROM calls JOIN personal USING (id)
)
(
    SELECT 'it_data' AS report, id::VARCHAR AS label, sales_amount AS value
    FROM pairs
    WHERE area = 'IT'
    ORDER BY sales_amount DESC NULLS LAST, id
    LIMIT 100
)
UNION ALL
SELECT 'marketing_address_info', regexp_extract(address, '\b\d{4}\s\w{2}\b'), NULL
FROM pairs
WHERE area = 'Marketing'
UNION ALL
SELECT 'department_breakdown', area, round(sum(sales_amount::DECIMAL(38, 6)), 2)::DOUBLE
FROM pairs
GROUP BY area
UNION ALL
SELECT 'best_performers', id::VARCHAR, ratio
FROM pairs
WHERE ratio > 0.75
QUALIFY rank() OVER (PARTITION BY area ORDER BY ratio DESC) <= 3
