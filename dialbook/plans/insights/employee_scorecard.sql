WITH sold AS (
    SELECT
        caller_id AS id,
        count(*) AS sales,
        sum(quantity) AS quantity,
        count(DISTINCT company) AS buyers
    FROM employee_sales
    GROUP BY caller_id
), leaders AS (
    SELECT caller_id AS id, product_sold AS top_product
    FROM employee_sales
    WHERE product_sold IS NOT NULL
    GROUP BY caller_id, product_sold
    QUALIFY row_number() OVER (
        PARTITION BY caller_id ORDER BY coalesce(sum(quantity), 0) DESC, product_sold
    ) = 1
)
SELECT
    id,
    area,
    name,
    calls_made,
    calls_successful,
    sales_amount,
    coalesce(sales, 0) AS sale_count,
    coalesce(quantity, 0)::BIGINT AS total_quantity,
    coalesce(buyers, 0) AS companies,
    top_product
FROM employee_calls JOIN employee_personal USING (id)
LEFT JOIN sold USING (id)
LEFT JOIN leaders USING (id)
