WITH timely AS (
    SELECT DISTINCT *
    FROM sales_feed
    WHERE epoch_us(sent_at) - epoch_us(sold_at) <= epoch_us(INTERVAL 48 HOURS)
), spaced AS (
    SELECT
        *,
        epoch_us(sold_at) - lag(epoch_us(sold_at)) OVER (PARTITION BY caller_id ORDER BY sold_at)
            > epoch_us(INTERVAL 30 MINUTES) AS after_break
    FROM timely
    WHERE caller_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY caller_id ORDER BY sold_at) AS breaks
    FROM spaced
)
SELECT
    caller_id,
    min(sold_at) AS first_sale,
    max(sold_at) AS last_sale,
    count(*) AS sale_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM numbered
GROUP BY caller_id, breaks
