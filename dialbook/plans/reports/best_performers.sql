WITH rated AS (
    SELECT
        *,
        sign(calls_successful) * sign(calls_made)
            * ((200 * abs(calls_successful::HUGEINT) + abs(calls_made))
                // nullif(2 * abs(calls_made::HUGEINT), 0)) / 100 AS percentage_successful_calls
    FROM employee_calls JOIN employee_personal USING (id)
)
SELECT *, rank() OVER (PARTITION BY area ORDER BY percentage_successful_calls DESC)::INT AS rank
FROM rated
QUALIFY rank <= 3 AND percentage_successful_calls > 0.75
