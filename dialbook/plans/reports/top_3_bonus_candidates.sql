WITH rated AS (
    SELECT
        *,
        sign(calls_successful) * sign(calls_made)
            * ((200 * abs(calls_successful::HUGEINT) + abs(calls_made))
                // nullif(2 * abs(calls_made::HUGEINT), 0)) / 100 AS percentage_successful_calls
    FROM employee_calls JOIN employee_personal USING (id)
), once AS (
    SELECT *
    FROM rated
    WHERE percentage_successful_calls > 0.75
    QUALIFY row_number() OVER (
        PARTITION BY area, id ORDER BY percentage_successful_calls DESC, sales_amount DESC, name
    ) = 1
)
SELECT
    area,
    row_number() OVER (
        PARTITION BY area ORDER BY percentage_successful_calls DESC, sales_amount DESC, id
    )::INT AS position,
    id,
    name,
    percentage_successful_calls,
    sales_amount
FROM once
QUALIFY position <= 3
