WITH placed AS (
    SELECT
        area,
        sales_amount,
        row_number() OVER (PARTITION BY area ORDER BY sales_amount) AS place,
        count(*) OVER (PARTITION BY area) AS n
    FROM employee_calls JOIN employee_personal USING (id)
    WHERE sales_amount IS NOT NULL
)
SELECT
    area,
    n AS employees,
    avg(sales_amount) AS mean,
    stddev_pop(sales_amount) AS std_dev,
    min(sales_amount) FILTER (place = (25 * n + 99) // 100) AS p25,
    min(sales_amount) FILTER (place = (50 * n + 99) // 100) AS p50,
    min(sales_amount) FILTER (place = (75 * n + 99) // 100) AS p75,
    min(sales_amount) FILTER (place = (99 * n + 99) // 100) AS p99,
    if(mean > 0, sum((2 * place - n - 1) * sales_amount) / (n * n * mean), NULL) AS gini
FROM placed
GROUP BY area, n
