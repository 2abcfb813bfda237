WITH timely AS (
    SELECT DISTINCT *
    FROM sales_feed
    WHERE epoch_us(sent_at) - epoch_us(sold_at) <= epoch_us(INTERVAL 48 HOURS)
)
SELECT
    to_timestamp((floor(epoch(sold_at) / 900) - quarters_back) * 900) AS window_start,
    country,
    count(*) AS sale_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters_back FROM timely)
GROUP BY ALL
