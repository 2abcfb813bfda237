WITH records AS (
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
), calls AS (
    SELECT
        f[2] AS area,
        try_cast(regexp_extract(f[3], '^ *(-?[0-9]+) *$', 1) AS BIGINT) AS made,
        try_cast(regexp_extract(f[4], '^ *(-?[0-9]+) *$', 1) AS BIGINT) AS successful
    FROM records
)
SELECT
    area,
    count(*) AS records,
    count(*) FILTER (made IS NULL OR successful IS NULL) AS incomplete,
    coalesce(sum(made), 0)::BIGINT AS total_calls_made,
    coalesce(sum(successful), 0)::BIGINT AS total_calls_successful,
    100 * (total_calls_successful / nullif(total_calls_made, 0)) AS percentage_successful
FROM calls
GROUP BY area
