WITH moments AS (
    SELECT *
    FROM personal_feed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT *
    FROM moments
    WINDOW story AS (PARTITION BY id ORDER BY changed_at)
    QUALIFY has_left
        OR lag(has_left, 1, true) OVER story
        OR address IS DISTINCT FROM lag(address) OVER story
)
SELECT
    id,
    address,
    changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at) AS valid_to,
    valid_to IS NULL AS is_current
FROM turns
QUALIFY NOT has_left
