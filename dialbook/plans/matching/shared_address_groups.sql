WITH RECURSIVE homes AS (
    SELECT DISTINCT id, regexp_replace(lower(address), '\s', '', 'g') AS home
    FROM (SELECT id, address FROM employee_personal UNION SELECT id, address FROM personal_feed)
    WHERE regexp_matches(address, '\b\d{4}\s\w{2}\b')
), links AS (
    SELECT DISTINCT one.id, other.id AS other_id
    FROM homes AS one JOIN homes AS other USING (home)
    WHERE one.id <> other.id
), reached AS (
    SELECT id AS origin, id FROM links GROUP BY id HAVING id < min(other_id)
    UNION
    SELECT origin, other_id FROM reached JOIN links USING (id)
)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY id
