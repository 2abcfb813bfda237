WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER onward AS last_line,
        [content, lead(content) OVER onward, lead(content, 2) OVER onward] AS contents
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines)
    WHERE content <> ''
    WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT * FROM windows WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS is_cut
    FROM later
), rebuilt AS (
    SELECT doc_id, count(is_cut) AS removed,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_cut IS NULL), '') AS text
    FROM lines LEFT JOIN covered USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(removed, 0) AS n_lines_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
