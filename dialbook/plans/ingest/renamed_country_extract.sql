SELECT
    sales.id AS sale_id,
    caller_id AS employee_id,
    company,
    country,
    product_sold AS product,
    quantity,
    name AS employee_name
FROM employee_sales AS sales
JOIN employee_personal AS personal ON personal.id = sales.caller_id
WHERE country IN ('Netherlands', 'Belgium', 'Luxembourg')
