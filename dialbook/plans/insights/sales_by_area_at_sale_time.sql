SELECT
    sales.id,
    caller_id,
    sold_at,
    quantity,
    coalesce(shifts.area, homes.area) AS area,
    report_id
FROM sales_feed AS sales
LEFT JOIN (SELECT id AS caller_id, min(area) AS area FROM employee_calls GROUP BY id) AS homes
    USING (caller_id)
LEFT JOIN (SELECT * FROM calls_feed WHERE area IS NOT NULL) AS shifts
    ON shifts.id = sales.caller_id AND shift_start <= sold_at
QUALIFY row_number() OVER (PARTITION BY sales.id ORDER BY shift_start DESC, report_id DESC) = 1
