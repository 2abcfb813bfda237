SELECT
    grouping(area, country, product_sold)::INT AS level,
    area,
    country,
    product_sold,
    count(*) AS sale_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    count(DISTINCT caller_id) AS callers
FROM employee_sales
LEFT JOIN (SELECT id AS caller_id, min(area) AS area FROM employee_calls GROUP BY id)
    USING (caller_id)
GROUP BY CUBE (area, country, product_sold)
HAVING count(*) > 0
