SELECT country, caller_id, name, sum(quantity)::BIGINT AS total_quantity
FROM employee_sales
JOIN (SELECT id AS caller_id, min(name) AS name FROM employee_personal GROUP BY id)
    USING (caller_id)
WHERE country IS NOT NULL AND quantity IS NOT NULL
GROUP BY country, caller_id, name
QUALIFY row_number() OVER (PARTITION BY country ORDER BY sum(quantity) DESC, caller_id) = 1
