WITH latest AS (
    SELECT *
    FROM personal_feed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT id, name, address, sales_amount, changed_at FROM latest WHERE NOT has_left
UNION ALL
SELECT *, NULL FROM employee_personal ANTI JOIN latest USING (id)
