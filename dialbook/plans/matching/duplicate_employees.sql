WITH people AS (
    SELECT DISTINCT
        id,
        regexp_replace(lower(regexp_extract(address, '\b\d{4}\s\w{2}\b')), '\s', '', 'g') AS zip,
        regexp_replace(lower(name), '\s', '', 'g') AS key
    FROM employee_personal
    WHERE zip <> '' AND key <> ''
), variants AS (
    SELECT *, if(cut = 0, key, left(key, cut - 1) || substr(key, cut + 1)) AS variant
    FROM (SELECT *, unnest(generate_series(0, length(key))) AS cut FROM people)
)
SELECT one.id, other.id AS other_id, min((one.key <> other.key)::INT) AS distance
FROM variants AS one JOIN variants AS other USING (zip, variant)
WHERE one.id < other.id AND (one.cut = other.cut OR one.cut = 0 OR other.cut = 0)
GROUP BY ALL
