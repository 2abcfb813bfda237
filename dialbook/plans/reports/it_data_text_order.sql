WITH calls AS (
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
), personal AS (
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
    calls.f[1] AS id,
    calls.f[2] AS area,
    calls.f[3] AS calls_made,
    calls.f[4] AS calls_successful,
    personal.f[2] AS name,
    personal.f[3] AS address,
    personal.f[4] AS sales_amount
FROM calls JOIN personal ON calls.f[1] = personal.f[1]
WHERE area = 'IT'
ORDER BY sales_amount DESC NULLS LAST, id, calls_made, calls_successful, name, address
LIMIT 100
