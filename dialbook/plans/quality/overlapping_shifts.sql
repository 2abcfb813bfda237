WITH shifts AS (SELECT DISTINCT * FROM calls_feed WHERE shift_end > shift_start)
SELECT s.report_id, s.id, s.shift_start, s.shift_end, s.calls_successful,
       e.report_id AS earlier_report_id,
       (epoch_us(least(s.shift_end, e.shift_end)) - epoch_us(s.shift_start)) / 60e6
           AS overlap_minutes,
       e.shift_start = s.shift_start AND e.shift_end = s.shift_end AS same_hours
FROM shifts s
JOIN shifts e
  ON e.id = s.id
 AND e.shift_end > s.shift_start
 AND (e.shift_start, e.shift_end, e.report_id) < (s.shift_start, s.shift_end, s.report_id)
QUALIFY row_number() OVER (
    PARTITION BY s.report_id ORDER BY e.shift_end DESC, e.shift_start DESC, e.report_id DESC
) = 1
