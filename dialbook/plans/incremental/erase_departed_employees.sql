WITH departed AS (
    SELECT id, has_left FROM personal_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
        AND has_left
), everything(source, id, figure, is_personal) AS (
    SELECT 'employee_personal', id, sales_amount, true FROM employee_personal
    UNION ALL SELECT 'personal_feed', id, sales_amount, true FROM personal_feed
    UNION ALL SELECT 'employee_calls', id, calls_made, false FROM employee_calls
    UNION ALL SELECT 'calls_feed', id, calls_made, false FROM calls_feed
    UNION ALL SELECT 'employee_sales', caller_id, quantity, false FROM employee_sales
    UNION ALL SELECT 'sales_feed', caller_id, quantity, false FROM sales_feed
)
SELECT source, if(has_left, NULL, id) AS employee_id, count(*) AS row_count,
    round(sum(coalesce(figure, 0)::DECIMAL(38, 6)), 2)::DOUBLE AS total
FROM everything LEFT JOIN departed USING (id)
WHERE has_left IS NULL OR NOT is_personal
GROUP BY source, employee_id
