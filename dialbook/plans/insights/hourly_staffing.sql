WITH shifts AS (
    SELECT DISTINCT report_id, id, area, coalesce(calls_made, 0) AS calls,
        epoch_us(shift_start) AS began, epoch_us(shift_end) AS ended
    FROM calls_feed WHERE id IS NOT NULL AND ended - began BETWEEN 1 AND 86400000000
), pieces AS (
    SELECT *, greatest(began, hour) AS since, least(ended, hour + 3600000000) AS till
    FROM (SELECT *, unnest(range(began - began % 3600000000, ended, 3600000000)) AS hour FROM shifts)
), uncovered AS (
    SELECT *, greatest(0, till - greatest(since, max(till) OVER (
        PARTITION BY area, hour, id ORDER BY since, till, report_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ))) AS worked, (
        SELECT count(DISTINCT o.id) FROM pieces o
        WHERE o.area IS NOT DISTINCT FROM p.area AND o.hour = p.hour
            AND o.since <= p.since AND p.since < o.till
    ) AS present
    FROM pieces p
)
SELECT area, make_timestamptz(hour) AS hour_start, count(DISTINCT id) AS employees,
    max(present) AS peak_employees, sum(worked) / 3600000000 AS staff_hours,
    sum(calls * ((till - since) / (ended - began))) AS calls_made
FROM uncovered GROUP BY area, hour
