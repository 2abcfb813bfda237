SELECT *
FROM employee_calls JOIN employee_personal USING (id)
WHERE area = 'IT'
ORDER BY sales_amount DESC NULLS LAST, id, calls_made, calls_successful, name, address
LIMIT 100
