WITH sent(source, message, happened, sent_at) AS (
    SELECT 'calls_feed', report_id, epoch_us(shift_end), epoch_us(sent_at) FROM calls_feed
    UNION ALL
    SELECT 'personal_feed', change_id, epoch_us(changed_at), epoch_us(sent_at) FROM personal_feed
    UNION ALL
    SELECT 'sales_feed', id, epoch_us(sold_at), epoch_us(sent_at) FROM sales_feed
)
SELECT source,
       date_trunc('week', make_timestamp(happened))::DATE AS week_start,
       count(DISTINCT message) AS messages,
       count(*) AS deliveries,
       count(DISTINCT message) FILTER (sent_at < happened) AS early,
       count(DISTINCT message) FILTER (sent_at - happened > 48 * 3600e6) AS late,
       max(sent_at - happened) / 3600e6 AS longest_delay_hours
FROM sent
GROUP BY ALL
