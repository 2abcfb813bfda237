SELECT
    regexp_replace(
        replace(regexp_replace(address, '\b\d{4}\s\w{2}\b', '', 'g'), '"', ''), '\s*,\s*', '', 'g'
    ) AS address,
    regexp_extract(address, '\b\d{4}\s\w{2}\b') AS zip_code
FROM employee_calls JOIN employee_personal USING (id)
WHERE area = 'Marketing'
