WITH rated AS (
    SELECT
        *,
        sign(calls_successful) * sign(calls_made)
            * ((200 * abs(calls_successful::HUGEINT) + abs(calls_made))
                // nullif(2 * abs(calls_made::HUGEINT), 0)) / 100 AS percentage_successful_calls
    FROM employee_calls JOIN employee_personal USING (id)
), best AS (
    SELECT id
    FROM rated
    WHERE percentage_successful_calls > 0.75
    QUALIFY rank() OVER (PARTITION BY area ORDER BY percentage_successful_calls DESC) <= 3
)
SELECT 'it_data' AS report, least(count(*), 100) AS row_count FROM rated WHERE area = 'IT'
UNION ALL
SELECT 'marketing_address_info', count(*) FROM rated WHERE area = 'Marketing'
UNION ALL
SELECT 'department_breakdown', count(*) FROM (SELECT DISTINCT area FROM rated)
UNION ALL
SELECT 'best_performers', count(*) FROM best
