WITH RECURSIVE bought AS (
    SELECT DISTINCT company, product_sold AS product
    FROM employee_sales
    WHERE company IS NOT NULL AND product_sold IS NOT NULL
), baskets AS (
    SELECT count(DISTINCT company) AS n FROM bought
), held AS (
    SELECT company, [product] AS items FROM bought
    UNION ALL
    SELECT company, list_append(items, product)
    FROM held JOIN bought USING (company)
    WHERE product > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, product)
        >= (SELECT greatest(10, (n + 49) // 50) FROM baskets)
)
SELECT
    array_to_string(items, ' | ') AS products,
    len(items)::INT AS set_size,
    count(*) AS companies,
    count(*) / (SELECT n FROM baskets) AS support
FROM held
WHERE len(items) > 1
GROUP BY items
