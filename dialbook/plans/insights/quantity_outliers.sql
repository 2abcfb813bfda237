WITH placed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY product_sold ORDER BY quantity) AS place,
        count(*) OVER (PARTITION BY product_sold) AS n
    FROM employee_sales
    WHERE product_sold IS NOT NULL AND quantity IS NOT NULL
), quartiles AS (
    SELECT
        product_sold,
        min(quantity) FILTER (place = (n + 3) // 4) AS q1,
        min(quantity) FILTER (place = (3 * n + 3) // 4) AS q3
    FROM placed
    GROUP BY product_sold
)
SELECT id, caller_id, product_sold, quantity, q1, q3, if(quantity > q3, 'high', 'low') AS direction
FROM placed JOIN quartiles USING (product_sold)
WHERE quantity NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
