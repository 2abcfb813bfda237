SELECT DISTINCT
    *,
    CASE
        WHEN caller_id IS NULL OR product_sold IS NULL OR quantity IS NULL OR sold_at IS NULL
            THEN 'incomplete'
        WHEN caller_id NOT IN (SELECT id FROM employee_calls WHERE id IS NOT NULL)
            THEN 'unknown_caller'
        WHEN epoch_us(sent_at) - epoch_us(sold_at) > epoch_us(INTERVAL 48 HOURS) THEN 'late'
        ELSE 'accepted'
    END AS status
FROM sales_feed
