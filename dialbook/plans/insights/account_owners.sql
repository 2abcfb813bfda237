WITH dealings AS (
    SELECT company, caller_id, area, count(*) AS sales
    FROM employee_sales
    JOIN (SELECT id AS caller_id, min(area) AS area FROM employee_calls GROUP BY id)
        USING (caller_id)
    WHERE company IS NOT NULL AND area IS NOT NULL
    GROUP BY ALL
)
SELECT
    company,
    count(DISTINCT area) OVER account AS areas,
    count(*) OVER account AS callers,
    (sum(sales) OVER account)::BIGINT AS sale_count,
    caller_id AS owner_id,
    area AS owner_area,
    sales / sale_count AS owner_share
FROM dealings
WINDOW account AS (PARTITION BY company)
QUALIFY areas > 1 AND row_number() OVER (PARTITION BY company ORDER BY sales DESC, caller_id) = 1
