SELECT DISTINCT
    * EXCLUDE (sent_at),
    if(id IN (SELECT id FROM employee_sales), 'restated', 'new') AS origin
FROM sales_feed
UNION ALL
SELECT *, NULL, 'kept' FROM employee_sales ANTI JOIN sales_feed USING (id)
