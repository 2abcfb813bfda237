SELECT
    area,
    product_sold,
    sum(quantity)::BIGINT AS total_quantity,
    rank() OVER (PARTITION BY area ORDER BY sum(quantity) DESC)::INT AS rank
FROM employee_sales
JOIN (SELECT DISTINCT id AS caller_id, area FROM employee_calls) USING (caller_id)
WHERE country = 'Netherlands' AND product_sold IS NOT NULL AND quantity IS NOT NULL
GROUP BY area, product_sold
QUALIFY rank <= 3
