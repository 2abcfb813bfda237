WITH ids AS (
    SELECT id FROM employee_calls
    UNION
    SELECT id FROM employee_personal
    UNION
    SELECT caller_id FROM employee_sales
), counted AS (
    SELECT
        id,
        (SELECT count(*) FROM employee_calls WHERE id IS NOT DISTINCT FROM ids.id) AS calls_rows,
        (SELECT count(*) FROM employee_personal WHERE id IS NOT DISTINCT FROM ids.id)
            AS personal_rows,
        (SELECT count(*) FROM employee_sales WHERE caller_id IS NOT DISTINCT FROM ids.id)
            AS sales_rows
    FROM ids
)
SELECT
    *,
    if(id IS NULL, 0, calls_rows * personal_rows) AS joined_rows,
    if(joined_rows = 0, 'lost', 'multiplied') AS problem
FROM counted
WHERE joined_rows <> 1
