SELECT * REPLACE (
    nullif(area, '') AS area, nullif(name, '') AS name, nullif(address, '') AS address
)
FROM employee_calls JOIN employee_personal USING (id)
