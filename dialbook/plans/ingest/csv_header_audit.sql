WITH lines AS (
    SELECT 'calls_csv' AS source, * FROM calls_csv
    UNION ALL
    SELECT 'personal_csv', * FROM personal_csv
    UNION ALL
    SELECT 'sales_csv', * FROM sales_csv
), schemas (source, expected) AS (
    VALUES
        ('calls_csv', ['id', 'area', 'calls_made', 'calls_successful']),
        ('personal_csv', ['id', 'name', 'address', 'sales_amount']),
        ('sales_csv', [
            'id', 'caller_id', 'company', 'recipient', 'age', 'country', 'product_sold', 'quantity'
        ])
), files AS (
    SELECT
        source,
        file_name,
        lower(ltrim(min(line) FILTER (line_no = 1), chr(65279))) AS header,
        coalesce(string_split(header, ','), []) AS names,
        count(*) FILTER (line_no <> 1 AND trim(line, ' ') <> '') AS records
    FROM lines
    GROUP BY source, file_name
)
SELECT
    source,
    file_name,
    array_to_string(list_filter(expected, lambda name: name NOT IN names), ',') AS missing_columns,
    array_to_string(list_filter(names, lambda name: name NOT IN expected), ',') AS extra_columns,
    names = expected AS as_expected,
    records
FROM files JOIN schemas USING (source)
