WITH calls AS (
    SELECT
        *,
        sum(calls_successful) OVER (PARTITION BY area) AS successful,
        sum(calls_made) OVER (PARTITION BY area) AS made
    FROM employee_calls
)
SELECT
    * EXCLUDE (successful, made),
    sign(calls_successful) * sign(calls_made)
        * ((200 * abs(calls_successful::HUGEINT) + abs(calls_made))
            // nullif(2 * abs(calls_made::HUGEINT), 0)) / 100 AS success_ratio,
    sign(successful) * sign(made)
        * ((200 * abs(successful::HUGEINT) + abs(made))
            // nullif(2 * abs(made::HUGEINT), 0)) / 100 AS area_ratio,
    success_ratio > area_ratio AS above_area
FROM calls
