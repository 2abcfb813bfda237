WITH lines AS (
    SELECT source, file_name, line_no, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda field: nullif(if(
            field LIKE '"%',
            replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'),
            field
        ), '')
    ) AS f, list_transform(
        f, lambda field: try_cast(regexp_extract(field, '^ *(-?[0-9]+) *$', 1) AS BIGINT)
    ) AS numbers
    FROM (
        SELECT 'calls' AS source, * FROM calls_csv
        UNION ALL SELECT 'personal', * FROM personal_csv
        UNION ALL SELECT 'sales', * FROM sales_csv
    )
    WHERE trim(line, ' ') <> ''
), headers AS (
    SELECT file_name, list_transform(f, lambda name: lower(ltrim(name, chr(65279)))) AS names
    FROM lines WHERE source = 'sales' AND line_no = 1
), sales AS (
    SELECT numbers[list_position(names, 'caller_id')] AS caller_id,
        f[list_position(names, 'country')] AS country,
        f[list_position(names, 'product_sold')] AS product_sold,
        numbers[list_position(names, 'quantity')] AS quantity
    FROM lines JOIN headers USING (file_name)
    WHERE source = 'sales' AND line_no <> 1 AND quantity IS NOT NULL
), areas AS (
    SELECT DISTINCT numbers[1] AS caller_id, f[2] AS area
    FROM lines WHERE source = 'calls' AND line_no <> 1
), employees AS (
    SELECT DISTINCT numbers[1] AS caller_id FROM lines WHERE source = 'personal' AND line_no <> 1
)
SELECT 'top_3_most_sold_per_department_netherlands' AS report, area AS section,
    product_sold AS label, sum(quantity)::BIGINT AS total_quantity
FROM sales JOIN areas USING (caller_id)
WHERE country = 'Netherlands' AND product_sold IS NOT NULL
GROUP BY area, product_sold
QUALIFY rank() OVER (PARTITION BY area ORDER BY sum(quantity) DESC) <= 3
UNION ALL
SELECT 'best_salesperson', country, caller_id::VARCHAR, sum(quantity)::BIGINT
FROM sales JOIN employees USING (caller_id)
WHERE country IS NOT NULL
GROUP BY country, caller_id
QUALIFY row_number() OVER (PARTITION BY country ORDER BY sum(quantity) DESC, caller_id) = 1
UNION ALL
SELECT 'extra_insight_two', country, product_sold, sum(quantity)::BIGINT
FROM sales GROUP BY country, product_sold
