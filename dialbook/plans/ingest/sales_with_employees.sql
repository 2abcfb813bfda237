SELECT sales.* RENAME (id AS sale_id), calls.* EXCLUDE (id), personal.* EXCLUDE (id)
FROM employee_sales AS sales
JOIN employee_calls AS calls ON calls.id = sales.caller_id
JOIN employee_personal AS personal ON personal.id = sales.caller_id
