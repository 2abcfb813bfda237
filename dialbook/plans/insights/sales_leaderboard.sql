SELECT
    id,
    area,
    name,
    sales_amount,
    rank() OVER (ORDER BY sales_amount DESC) AS overall_rank,
    rank() OVER (PARTITION BY area ORDER BY sales_amount DESC) AS area_rank,
    (1 + 10 * (overall_rank - 1) // count(*) OVER ())::INT AS decile
FROM employee_calls JOIN employee_personal USING (id)
WHERE sales_amount IS NOT NULL
