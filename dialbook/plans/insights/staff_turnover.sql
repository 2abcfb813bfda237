WITH states AS (
    SELECT id, changed_at, NOT arg_max(has_left, change_id) AS is_on,
        date_trunc('week', make_timestamp(epoch_us(changed_at)))::DATE AS week_start
    FROM personal_feed WHERE id IS NOT NULL GROUP BY id, changed_at
), people AS (
    SELECT id, (SELECT min(area) FROM employee_calls c WHERE c.id = ids.id) AS area,
        EXISTS (FROM employee_personal p WHERE p.id = ids.id) AS was_stored
    FROM (SELECT id FROM employee_personal WHERE id IS NOT NULL UNION SELECT id FROM states) ids
), movements AS (
    SELECT area, week_start, CASE
        WHEN is_on = coalesce(lag(is_on) OVER earlier, was_stored) THEN 'none'
        WHEN NOT is_on THEN 'departed'
        WHEN was_stored OR bool_or(is_on) OVER earlier THEN 'returned'
        ELSE 'hired'
    END AS kind
    FROM states JOIN people USING (id)
    WINDOW earlier AS (
        PARTITION BY id ORDER BY changed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), counted AS (
    SELECT a.area, w.week_start, a.headcount, count(*) FILTER (kind = 'hired') AS hired,
        count(*) FILTER (kind = 'returned') AS returned,
        count(*) FILTER (kind = 'departed') AS departed
    FROM (SELECT area, count(*) FILTER (was_stored) AS headcount FROM people GROUP BY area) a
    JOIN (SELECT DISTINCT week_start FROM states) w ON true
    LEFT JOIN movements m ON m.area IS NOT DISTINCT FROM a.area AND m.week_start = w.week_start
    GROUP BY ALL
), rolled AS (
    SELECT *, (headcount + sum(hired + returned - departed) OVER (
        PARTITION BY area ORDER BY week_start
    ))::BIGINT AS closing
    FROM counted
)
SELECT area, week_start, closing - hired - returned + departed AS opening, hired, returned,
    departed, closing, departed / nullif((opening + closing) / 2, 0) AS turnover
FROM rolled
