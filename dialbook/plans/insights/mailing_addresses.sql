WITH split AS (
    SELECT id, list_filter(
        list_transform(
            string_split(address, ','), lambda piece: regexp_replace(piece, '^\s+|\s+$', '', 'g')
        ),
        lambda piece: piece <> ''
    ) AS pieces
    FROM employee_personal
), anchored AS (
    SELECT *, list_position(
        list_transform(pieces, lambda piece: regexp_full_match(piece, '\d{4}\s*[A-Za-z]{2}')), true
    ) AS place
    FROM split
)
SELECT
    id,
    regexp_replace(pieces[place - 1], '\s* \d+$', '') AS street,
    nullif(regexp_extract(pieces[place - 1], ' (\d+)$', 1), '') AS house_number,
    left(pieces[place], 4) || ' ' || upper(right(pieces[place], 2)) AS zip_code,
    pieces[place + 1] AS town,
    array_to_string(list_filter(pieces, lambda piece, i: i IS DISTINCT FROM place), ', ')
        AS address_without_zip
FROM anchored
