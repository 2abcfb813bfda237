SELECT
    id,
    area,
    coalesce(sum(calls_made), 0)::BIGINT AS calls_made,
    coalesce(sum(calls_successful), 0)::BIGINT AS calls_successful,
    count(report_id) AS reports
FROM (SELECT * FROM employee_calls UNION ALL BY NAME SELECT DISTINCT * FROM calls_feed)
WHERE id IS NOT NULL
GROUP BY id, area
