WITH totals AS (
    SELECT
        area,
        sum(sales_amount::DECIMAL(38, 6)) AS amount,
        sum(calls_successful) AS successful,
        sum(calls_made) AS made,
        sign(successful) * sign(made)
            * ((20000 * abs(successful) + abs(made)) // nullif(2 * abs(made), 0)) AS hundredths
    FROM employee_calls JOIN employee_personal USING (id)
    GROUP BY area
)
SELECT
    area,
    round(amount, 2)::DOUBLE AS total_sales_amount,
    successful::DOUBLE AS total_calls_successful,
    made::DOUBLE AS total_calls_made,
    (hundredths / 100)::VARCHAR || '%' AS percentage_successful
FROM totals
