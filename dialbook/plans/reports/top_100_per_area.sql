SELECT
    *,
    row_number() OVER (
        PARTITION BY area
        ORDER BY sales_amount DESC NULLS LAST, id, calls_made, calls_successful, name, address
    )::INT AS position
FROM employee_calls JOIN employee_personal USING (id)
WHERE area IS NOT NULL
QUALIFY position <= 100
