WITH usual AS (
    SELECT area, first_value(area) OVER (
        PARTITION BY lower(trim(area, ' ')) ORDER BY count(*) DESC, area
    ) AS usual_area
    FROM employee_calls GROUP BY area
), pairs AS (
    SELECT *, count(*) OVER (PARTITION BY id) = 1
        AND trim(area, ' ') <> '' AND trim(name, ' ') <> '' AND sales_amount IS NOT NULL
        AND calls_successful BETWEEN 0 AND calls_made
        AND regexp_matches(address, '\b\d{4}\s\w{2}\b') AS is_valid
    FROM employee_calls JOIN employee_personal USING (id)
), sides AS (
    SELECT 'reported' AS side, area, sales_amount, calls_successful, calls_made FROM pairs
    UNION ALL
    SELECT 'clean', usual_area, sales_amount, calls_successful, calls_made
    FROM pairs JOIN usual USING (area) WHERE is_valid
), figures AS (
    SELECT side, area, round(sum(sales_amount::DECIMAL(38, 6)), 2) AS amount,
        sum(calls_successful) AS successful, sum(calls_made) AS made,
        sign(successful) * sign(made)
            * ((20000 * abs(successful) + abs(made)) // nullif(2 * abs(made), 0)) AS hundredths
    FROM sides GROUP BY side, area
)
SELECT coalesce(r.area, c.area) AS area,
    r.amount::DOUBLE AS reported_sales_amount, r.successful::BIGINT AS reported_calls_successful,
    r.made::BIGINT AS reported_calls_made, r.hundredths / 100 AS reported_percentage,
    c.amount::DOUBLE AS clean_sales_amount, c.successful::BIGINT AS clean_calls_successful,
    c.made::BIGINT AS clean_calls_made, c.hundredths / 100 AS clean_percentage,
    (c.amount - r.amount)::DOUBLE AS sales_difference,
    (c.hundredths - r.hundredths) / 100 AS percentage_difference
FROM (FROM figures WHERE side = 'reported') r
FULL JOIN (FROM figures WHERE side = 'clean') c ON r.area IS NOT DISTINCT FROM c.area
