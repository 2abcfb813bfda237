SELECT
    country,
    product_sold,
    sum(quantity)::BIGINT AS total_quantity,
    sum(quantity) / nullif(sum(sum(quantity)) OVER (PARTITION BY country), 0) AS share
FROM employee_sales
WHERE quantity IS NOT NULL
GROUP BY country, product_sold
