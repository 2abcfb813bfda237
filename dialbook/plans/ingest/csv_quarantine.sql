WITH lines AS (
    SELECT 'calls_csv' AS source, * FROM calls_csv
    UNION ALL
    SELECT 'personal_csv', * FROM personal_csv
    UNION ALL
    SELECT 'sales_csv', * FROM sales_csv
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*")*)', 1),
        lambda field: regexp_replace(field, '^"(.*)"$', '\1')
    ) AS f
    FROM lines
), headers AS (
    SELECT
        source,
        file_name,
        list_transform(f, lambda name: lower(ltrim(name, chr(65279)))) AS names
    FROM split
    WHERE line_no = 1
)
SELECT
    source,
    file_name,
    line_no,
    line,
    CASE
        WHEN len(regexp_extract_all(line, '"')) % 2 = 1 THEN 'open_quote'
        WHEN len(f) <> coalesce(len(names), 0) THEN 'field_count'
        WHEN list_bool_or(list_transform(f, lambda field, place: field <> '' AND CASE
            WHEN names[place] = 'sales_amount'
                THEN NOT regexp_full_match(field, ' *-?[0-9]+(\.[0-9]*)? *')
            WHEN names[place] IN (
                'id', 'caller_id', 'calls_made', 'calls_successful', 'age', 'quantity'
            ) THEN try_cast(regexp_extract(field, '^ *(-?[0-9]+) *$', 1) AS BIGINT) IS NULL
        END)) THEN 'bad_number'
        WHEN coalesce(f[list_position(names, 'id')], '') = '' THEN 'no_id'
    END AS reason
FROM split LEFT JOIN headers USING (source, file_name)
WHERE line_no <> 1 AND trim(line, ' ') <> '' AND reason IS NOT NULL
