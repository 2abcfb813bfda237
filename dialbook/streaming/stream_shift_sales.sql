SELECT
    report_id,
    shifts.id,
    calls_successful,
    count(sales.id) AS sale_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM (SELECT DISTINCT * FROM calls_feed) AS shifts
LEFT JOIN (SELECT DISTINCT * FROM sales_feed) AS sales
    ON caller_id = shifts.id AND sold_at >= shift_start AND sold_at < shift_end
WHERE shifts.id IS NOT NULL
    AND epoch_us(shift_end) - epoch_us(shift_start) BETWEEN 1 AND epoch_us(INTERVAL 24 HOURS)
GROUP BY ALL
