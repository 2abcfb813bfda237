WITH totals AS (
    SELECT
        country,
        if(age BETWEEN 0 AND 120, age // 10 * 10, NULL)::INT AS age_band,
        product_sold,
        sum(quantity)::BIGINT AS total_quantity,
        count(DISTINCT (company, recipient)) FILTER (company IS NOT NULL AND recipient IS NOT NULL)
            AS recipients
    FROM employee_sales
    WHERE country IS NOT NULL AND product_sold IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY country, age_band ORDER BY total_quantity DESC)::INT AS rank
FROM totals
QUALIFY rank <= 3
