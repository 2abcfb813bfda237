WITH totals AS (
    SELECT
        grouping(area) = 1 AS is_total,
        area,
        sum(sales_amount::DECIMAL(38, 6)) AS amount,
        sum(calls_successful) AS successful,
        sum(calls_made) AS made,
        sign(successful) * sign(made)
            * ((20000 * abs(successful) + abs(made)) // nullif(2 * abs(made), 0)) AS hundredths
    FROM employee_calls JOIN employee_personal USING (id)
    GROUP BY ROLLUP (area)
)
SELECT
    is_total,
    area,
    format('{:,.2f}', round(amount, 2)::DOUBLE) AS total_sales,
    format('{:.2f}%', hundredths / 100) AS percentage_successful
FROM totals
