WITH latest AS (
    SELECT *
    FROM personal_feed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
), merged AS (
    SELECT id, sales_amount FROM employee_personal ANTI JOIN latest USING (id)
    UNION ALL
    SELECT id, sales_amount FROM latest WHERE NOT has_left
), lists AS (
    SELECT
        is_new,
        id,
        max(sales_amount) AS amount,
        row_number() OVER (PARTITION BY is_new ORDER BY max(sales_amount) DESC, id)::INT AS position
    FROM (
        SELECT false AS is_new, id, sales_amount FROM employee_personal
        UNION ALL
        SELECT true, id, sales_amount FROM merged
    )
    WHERE id IN (SELECT id FROM employee_calls WHERE area = 'IT')
    GROUP BY is_new, id
    QUALIFY position <= 100
)
SELECT
    id,
    earlier.position AS old_position,
    earlier.amount AS old_amount,
    later.position AS new_position,
    later.amount AS new_amount,
    CASE
        WHEN old_position IS NULL THEN 'entered'
        WHEN new_position IS NULL THEN 'dropped'
        WHEN new_position < old_position THEN 'up'
        WHEN new_position > old_position THEN 'down'
        ELSE 'same'
    END AS movement
FROM (SELECT * FROM lists WHERE NOT is_new) AS earlier
FULL JOIN (SELECT * FROM lists WHERE is_new) AS later USING (id)
