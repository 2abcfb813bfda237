WITH totals AS (
    SELECT
        area,
        id,
        sum(calls_made)::BIGINT AS calls_made,
        sum(calls_successful)::BIGINT AS calls_successful
    FROM (SELECT DISTINCT * FROM calls_feed)
    WHERE id IS NOT NULL AND calls_made IS NOT NULL AND calls_successful IS NOT NULL
    GROUP BY area, id
), rated AS (
    SELECT
        *,
        sign(calls_successful) * sign(calls_made)
            * ((200 * abs(calls_successful::HUGEINT) + abs(calls_made))
                // nullif(2 * abs(calls_made::HUGEINT), 0)) / 100 AS percentage_successful_calls
    FROM totals
)
SELECT *, rank() OVER (PARTITION BY area ORDER BY percentage_successful_calls DESC)::INT AS rank
FROM rated
QUALIFY rank <= 3 AND percentage_successful_calls > 0.75
