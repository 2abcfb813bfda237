SELECT
    area,
    round(sum(sales_amount::DECIMAL(38, 6)), 2)::DOUBLE AS total_sales_amount,
    sum(calls_successful)::BIGINT AS total_calls_successful,
    total_sales_amount / nullif(total_calls_successful, 0) AS sales_per_success
FROM employee_calls JOIN employee_personal USING (id)
GROUP BY area
