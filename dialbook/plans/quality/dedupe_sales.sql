WITH versions AS (
    SELECT *, count(*) AS repeats FROM employee_sales WHERE id IS NOT NULL GROUP BY ALL
)
SELECT
    * EXCLUDE (repeats),
    (sum(repeats) OVER (PARTITION BY id))::BIGINT AS copies,
    count(*) OVER (PARTITION BY id) AS versions
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY
        repeats DESC, caller_id DESC, company DESC, recipient DESC,
        age DESC, country DESC, product_sold DESC, quantity DESC
) = 1
