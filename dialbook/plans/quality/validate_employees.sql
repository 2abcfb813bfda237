WITH checks AS (
    SELECT 'employee_calls' AS source, id, unnest([
        if(id IS NULL, 'no_id', NULL),
        if(count(id) OVER (PARTITION BY id) > 1, 'repeated_id', NULL),
        if(coalesce(trim(area, ' '), '') = '', 'no_area', NULL),
        if(calls_made IS NULL OR calls_successful IS NULL, 'no_count', NULL),
        if(calls_made < 0 OR calls_successful < 0, 'negative_count', NULL),
        if(calls_successful > calls_made, 'too_many_successes', NULL)
    ]) AS rule
    FROM employee_calls
    UNION ALL
    SELECT 'employee_personal', id, unnest([
        if(id IS NULL, 'no_id', NULL),
        if(count(id) OVER (PARTITION BY id) > 1, 'repeated_id', NULL),
        if(coalesce(trim(name, ' '), '') = '', 'no_name', NULL),
        if(regexp_matches(address, '\b\d{4}\s\w{2}\b'), NULL, 'no_zip_code'),
        if(sales_amount IS NULL, 'no_amount', NULL)
    ])
    FROM employee_personal
)
SELECT * FROM checks WHERE rule IS NOT NULL
