WITH pairs AS (
    SELECT *, nullif(regexp_extract(address, '\b\d{4}\s\w{2}\b'), '') AS zip_code
    FROM employee_calls JOIN employee_personal USING (id)
)
SELECT
    area,
    left(zip_code, 2) AS region,
    count(DISTINCT id) AS employees,
    count(DISTINCT regexp_replace(lower(zip_code), '\s', '', 'g')) AS zip_codes,
    count(DISTINCT nullif(regexp_replace(lower(address), '\s', '', 'g'), '')) AS addresses
FROM pairs
GROUP BY ALL
