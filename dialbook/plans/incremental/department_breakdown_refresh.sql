WITH latest AS (
    SELECT *
    FROM personal_feed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
), merged AS (
    SELECT id, sales_amount FROM employee_personal ANTI JOIN latest USING (id)
    UNION ALL
    SELECT id, sales_amount FROM latest WHERE NOT has_left
)
SELECT
    area,
    count(*) AS employees,
    round(coalesce(sum(sales_amount::DECIMAL(38, 6)), 0), 2)::DOUBLE AS total_sales_amount
FROM employee_calls JOIN merged USING (id)
GROUP BY area
