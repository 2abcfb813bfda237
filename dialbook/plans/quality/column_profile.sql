WITH cells (source, column_name, value, size) AS (
    SELECT 'employee_calls', 'id', id::VARCHAR, id
    FROM employee_calls
    UNION ALL
    SELECT 'employee_calls', 'area', area, length(area)
    FROM employee_calls
    UNION ALL
    SELECT 'employee_calls', 'calls_made', calls_made::VARCHAR, calls_made
    FROM employee_calls
    UNION ALL
    SELECT 'employee_calls', 'calls_successful', calls_successful::VARCHAR, calls_successful
    FROM employee_calls
    UNION ALL
    SELECT 'employee_personal', 'id', id::VARCHAR, id
    FROM employee_personal
    UNION ALL
    SELECT 'employee_personal', 'name', name, length(name)
    FROM employee_personal
    UNION ALL
    SELECT 'employee_personal', 'address', address, length(address)
    FROM employee_personal
    UNION ALL
    SELECT 'employee_personal', 'sales_amount', sales_amount::VARCHAR, sales_amount
    FROM employee_personal
    UNION ALL
    SELECT 'employee_sales', 'id', id::VARCHAR, id
    FROM employee_sales
    UNION ALL
    SELECT 'employee_sales', 'caller_id', caller_id::VARCHAR, caller_id
    FROM employee_sales
    UNION ALL
    SELECT 'employee_sales', 'company', company, length(company)
    FROM employee_sales
    UNION ALL
    SELECT 'employee_sales', 'recipient', recipient, length(recipient)
    FROM employee_sales
    UNION ALL
    SELECT 'employee_sales', 'age', age::VARCHAR, age
    FROM employee_sales
    UNION ALL
    SELECT 'employee_sales', 'country', country, length(country)
    FROM employee_sales
    UNION ALL
    SELECT 'employee_sales', 'product_sold', product_sold, length(product_sold)
    FROM employee_sales
    UNION ALL
    SELECT 'employee_sales', 'quantity', quantity::VARCHAR, quantity
    FROM employee_sales
), counted AS (
    SELECT *, count(*) AS repeats FROM cells GROUP BY ALL
)
SELECT
    source,
    column_name,
    sum(repeats)::BIGINT AS row_count,
    coalesce(sum(repeats) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    count(value) AS distinct_count,
    coalesce(max(repeats) FILTER (value IS NOT NULL), 0) AS top_count,
    min(size)::DOUBLE AS minimum,
    max(size)::DOUBLE AS maximum
FROM counted
GROUP BY source, column_name
