WITH companies AS (
    SELECT
        company,
        sum(quantity)::BIGINT AS total_quantity,
        row_number() OVER downwards AS position,
        sum(sum(quantity)) OVER downwards AS so_far,
        sum(sum(quantity)) OVER () AS overall
    FROM employee_sales
    WHERE company IS NOT NULL AND quantity > 0
    GROUP BY company
    WINDOW downwards AS (ORDER BY sum(quantity) DESC, company)
)
SELECT
    company,
    total_quantity,
    position,
    so_far / overall AS cumulative_share,
    CASE
        WHEN 100 * (so_far - total_quantity) < 80 * overall THEN 'A'
        WHEN 100 * (so_far - total_quantity) < 95 * overall THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM companies
