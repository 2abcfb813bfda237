WITH weeks AS (
    SELECT
        area,
        date_trunc('week', make_timestamp(epoch_us(shift_start)))::DATE AS week_start,
        sum(calls_made)::BIGINT AS calls_made,
        sum(calls_successful)::BIGINT AS calls_successful
    FROM (SELECT DISTINCT * FROM calls_feed)
    WHERE shift_start IS NOT NULL AND calls_made IS NOT NULL AND calls_successful IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    calls_successful / nullif(calls_made, 0) AS success_ratio,
    (
        SELECT calls_successful / nullif(calls_made, 0)
        FROM weeks
        WHERE area IS NOT DISTINCT FROM this.area AND week_start = this.week_start - 7
    ) AS previous_ratio,
    (
        SELECT sum(calls_successful) / nullif(sum(calls_made), 0)
        FROM weeks
        WHERE area IS NOT DISTINCT FROM this.area
            AND week_start BETWEEN this.week_start - 21 AND this.week_start
    ) AS four_week_ratio
FROM weeks AS this
