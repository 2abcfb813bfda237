SELECT * FROM employee_calls JOIN employee_personal USING (id)
