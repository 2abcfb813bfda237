SELECT
    product_sold,
    coalesce(sum(quantity) FILTER (country = 'Netherlands'), 0)::BIGINT AS netherlands,
    coalesce(sum(quantity) FILTER (country = 'Belgium'), 0)::BIGINT AS belgium,
    coalesce(sum(quantity) FILTER (country = 'Germany'), 0)::BIGINT AS germany,
    coalesce(sum(quantity) FILTER (country = 'France'), 0)::BIGINT AS france,
    coalesce(sum(quantity), 0)::BIGINT - netherlands - belgium - germany - france
        AS other_countries,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM employee_sales
GROUP BY product_sold
