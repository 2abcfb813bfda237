WITH latest AS (
    SELECT *
    FROM personal_feed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT
    id,
    regexp_replace(
        replace(regexp_replace(address, '\b\d{4}\s\w{2}\b', '', 'g'), '"', ''), '\s*,\s*', '', 'g'
    ) AS address,
    regexp_extract(address, '\b\d{4}\s\w{2}\b') AS zip_code,
    changed_at
FROM latest
WHERE NOT has_left AND id IN (SELECT id FROM employee_calls WHERE area = 'Marketing')
